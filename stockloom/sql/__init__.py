"""Reference SQL implementations of the jobs, in DuckDB's dialect.

Each query is stored next to its job as ``<job>.sql`` and builds on the definitions in
``terms.sql``. The queries favour clarity over speed and share no code with the jobs, so tests can
compare the results of the two.
"""

import re
from collections.abc import Callable
from inspect import getfile
from pathlib import Path

_SPACE = r"[\s\x0B\x85\pZ]"
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Macros invoked as @name(column) in the SQL files; "{0}" is the column placeholder.
_STRIP = f"regexp_replace({{0}}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"
_MACROS = {
    "strip": _STRIP,
    "code": f"nullif(replace({_STRIP}, ' ', ''), '')",
    "barcode": rf"coalesce(regexp_replace(replace({_STRIP}, ' ', ''), '\.0$', ''), '')",
    "number": (
        f"CASE WHEN regexp_full_match({_STRIP}, '{_NUMBER}') "
        f"AND abs(TRY_CAST({_STRIP} AS DOUBLE)) < 1e15 THEN TRY_CAST({_STRIP} AS DOUBLE) END"
    ),
    "words": (
        "list_distinct(list_filter("
        f"regexp_split_to_array(lower(coalesce({{0}}, '')), '{_SPACE}+'), lambda word: word <> ''"
        "))"
    ),
}


def sql_file(job: Callable, query_name: str | None = None) -> Path:
    """Return the path of a job's SQL file, which may not exist."""
    return Path(getfile(job)).with_name(f"{query_name or job.__name__}.sql")


def load_sql(job: Callable, query_name: str | None = None) -> str:
    """Load a job's reference query as one statement over views named after the input tables.

    ``query_name`` selects another query in the job's directory, such as the exact version of an
    approximation.
    """
    shared_sql = Path(__file__).with_name("terms.sql").read_text(encoding="utf-8")
    job_sql = sql_file(job, query_name).read_text(encoding="utf-8")
    query = f"{shared_sql}\nSELECT * FROM (\n{job_sql})"
    return re.sub(
        r"@(\w+)\(([\w.]+)\)", lambda match: _MACROS[match[1]].format(match[2]), query
    )
