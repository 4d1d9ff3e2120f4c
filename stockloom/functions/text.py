"""Text cleaning and tokenization. Cleaning preserves case and accents."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_union,
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    replace,
    sort_array,
    substring,
    when,
)

from stockloom.functions.base import column_function

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


@column_function
def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. ``trim`` only removes ASCII spaces."""
    # Fast path: nearly all values start and end with a visible ASCII character. Checking those two
    # bytes costs a tenth as much as trimming by a character set.
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


@column_function
def non_blank(text: Column) -> Column:
    """Return the stripped text, or null if it is blank."""
    return nullif(strip(text), lit(""))


@column_function
def squeeze(text: Column) -> Column:
    """Strip the text and remove internal spaces."""
    return replace(strip(text), lit(" "))


@column_function
def clean_code(text: Column) -> Column:
    """Strip a product code and remove internal spaces, keeping leading zeros; null if blank."""
    return nullif(squeeze(text), lit(""))


@column_function
def word_set(text: Column) -> Column:
    """Return the distinct lowercase words sorted by code point, or an empty array for null."""
    lowered = lower(coalesce(text, lit("")))
    return sort_array(array_distinct(regexp_extract_all(lowered, lit(r"(?U)\S+"), 0)))


def search_keywords(name_col: str, *id_cols: str) -> Column:
    """Return a product's sorted search terms: the words in its name and its full identifiers."""
    identifiers = array(*[lower(coalesce(id_col, lit(""))) for id_col in id_cols])
    return sort_array(array_union(word_set(name_col), array_remove(identifiers, "")))
