"""Encode reports as spreadsheet workbooks.

Spark numbers the rows, partitions them into workbooks and renders their XML; Python only zips it.
A workbook is capped at about a million rows, which bounds the work per task regardless of report
size. Each task receives the XML in compressed blocks and decompresses them one at a time.
"""

import io
import itertools
from collections.abc import Iterator, Mapping, Sequence
from contextlib import nullcontext
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    create_map,
    expr,
    get,
    greatest,
    length,
    lit,
    transform,
    try_element_at,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from stockloom import xlsx
from stockloom.folders import Folder
from stockloom.functions.base import aliased_exprs
from stockloom.operators.axes import Axis, WideFormat
from stockloom.operators.ranking import rank_rows
from stockloom.runtime import as_struct, parallelism
from stockloom.sinks.files import new_file, force_evaluation
from stockloom.sinks.layouts import Layout

ROWS_PER_WORKBOOK = xlsx.MAX_SHEET_ROWS - 1

_ROWS_PER_BLOCK = 250
_BLOCK_CODEC = "zstd"
_PAGE_KEY = ("line_order", "line", "workbook_no", "path")
_PACKED_SCHEMA = "sheet_names array<string>, row_count bigint, payload binary"
# Characters that are invalid in XML, even when escaped.
_INVALID_XML_CHARS = r"[^\t\n\r -\x{FFFD}\x{10000}-\x{10FFFF}]"
_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", r"\r": "&#13;"}


def longest(column: str) -> str:
    """Return SQL for the maximum display length of a column's values."""
    return f"max(length(string({column})))"


def column_width(max_length_expr: str, header: str, layout: Layout) -> str:
    """Return SQL for a column's width: fixed by the layout, or its longest value or header + 2."""
    if header in layout.fixed_widths:
        return str(layout.fixed_widths[header])
    return f"2 + greatest({max_length_expr}, {len(header)})"


def compute_column_widths(
    rows: DataFrame,
    by: Sequence[str],
    max_length_exprs: Mapping[str, str],
    layout: Layout,
) -> DataFrame:
    """Compute the ``width`` per group and ``header``, given SQL for each column's max length."""
    widths = ", ".join(
        column_width(sql, header, layout) for header, sql in max_length_exprs.items()
    )
    widths_df = rows.groupBy(*by).agg(expr(f"array({widths}) AS width"))
    with_headers_df = widths_df.withColumn("header", lit(list(max_length_exprs)))
    return with_headers_df.selectExpr(*by, "inline(arrays_zip(header, width))")


def with_section_columns(rows: DataFrame, layout: Layout) -> DataFrame:
    """Ensure a report has the ``line``, ``line_order`` and ``rank`` columns.

    A report that is not grouped by line becomes a single section.
    """
    if layout.by_line:
        return rows
    section_cols = {"line": lit(layout.title), "line_order": lit(1)}
    return rank_rows(rows, [], layout.order).withColumns(section_cols)


def build_section_workbooks(
    sections_df: DataFrame,
    layout: Layout,
    axis: Axis | None = None,
    page_size: int = ROWS_PER_WORKBOOK,
) -> DataFrame:
    """Build one single-sheet workbook for every ``page_size`` consecutive ranks in a section.

    Each ``path`` is prefixed with the section number so that identical sheet names do not collide.
    """
    workbooks_df = _pack(
        _build_paged_blocks(sections_df, layout, axis, page_size), _PAGE_KEY
    )
    return workbooks_df.selectExpr("*", "sheet_names[0] AS sheet_name")


def write_workbooks(
    sections_df: DataFrame, layout: Layout, axis: Axis | None, staging_dir: Folder
) -> None:
    """Stream the section workbooks directly to files, so that none has to fit in memory."""
    staging_dir.create()
    force_evaluation(
        _pack(
            _build_paged_blocks(sections_df, layout, axis, ROWS_PER_WORKBOOK),
            _PAGE_KEY,
            staging_dir.uri,
        )
    )


def build_site_workbooks(sections_df: DataFrame, layout: Layout) -> DataFrame:
    """Build one workbook per site, with one sheet per section.

    Sections need no pagination, because a site's master is itself a single sheet.
    """
    wide_format = _get_display_form(sections_df.drop("site_id"), layout, None)
    numbered_df = sections_df.selectExpr("*", "rank + 1 AS row_no")
    return _pack(
        _build_sheet_blocks(numbered_df, ["site_id"], wide_format, layout), ["site_id"]
    )


def build_workbooks_with_site_headers(
    rows: DataFrame, sites: DataFrame, layout: Layout
) -> DataFrame:
    """Build one single-sheet workbook per site in ``sites``, using that site's ``headers``.

    ``rows`` must have ``site_id``, ``row_no`` and ``cells`` (structs of ``text``, ``is_number``).
    """
    letters_expr = (
        "if(i >= 702, chr(65 + (i - 702) DIV 676), ''), "
        "if(i >= 26, chr(65 + (i - 26) DIV 26 % 26), ''), chr(65 + i % 26)"
    )
    number_xml, text_xml = (
        _cell_xml("cell.text", is_number, letters_expr) for is_number in (True, False)
    )
    cells = (
        f"transform(cells, (cell, i) -> if(cell.is_number, {number_xml}, {text_xml}))"
    )

    max_lengths_df = (
        rows.selectExpr("site_id", "posexplode(cells.text) AS (place, text)")
        .groupBy("site_id", "place")
        .agg(*aliased_exprs(length=longest("text")))
        .groupBy("site_id")
        .agg(
            *aliased_exprs(
                lengths="sort_array(collect_list(struct(place, length))).length"
            )
        )
    )
    fixed_widths = create_map(
        *map(lit, itertools.chain(*layout.fixed_widths.items(), ("", 0)))
    )
    widths = transform(
        "headers",
        lambda header, index: coalesce(
            try_element_at(fixed_widths, header),
            2 + greatest(get("lengths", index), length(header)),
        ),
    )
    sheets_df = sites.join(max_lengths_df, "site_id", "left").select(
        "site_id",
        "headers",
        widths.alias("widths"),
        lit(layout.title).alias("line"),
        lit(1).alias("line_order"),
    )
    blocks = sheets_df.join(
        _render_blocks(rows, ["site_id"], [cells]), "site_id", "left"
    )
    return _pack(
        _repartition_by_workbook(blocks.fillna(0, ["size", "bytes"]), ["site_id"]),
        ["site_id"],
    )


def _get_display_form(
    sections_df: DataFrame, layout: Layout, axis: Axis | None
) -> WideFormat:
    display_df = sections_df.drop(
        "line", "line_order", *([] if layout.by_line else ["rank"])
    )
    return WideFormat(display_df.schema, axis, layout.labels)


def _build_paged_blocks(
    sections_df: DataFrame, layout: Layout, axis: Axis | None, page_size: int
) -> DataFrame:
    if not 1 <= page_size <= ROWS_PER_WORKBOOK:
        raise ValueError(f"A workbook takes from 1 to {ROWS_PER_WORKBOOK} rows")
    title = f"translate(left(line, {xlsx.MAX_SHEET_NAME}), 'ÁÉÍÓÚÜÑáéíóúüñ', 'AEIOUUNaeiouun')"
    name_parts = rf"line_order, regexp_replace({title}, r'\W+', '_'), workbook_no"
    paged_df = sections_df.selectExpr(
        "*",
        f"int((rank - 1) DIV {page_size}) + 1 AS workbook_no",
        f"(rank - 1) % {page_size} + 2 AS row_no",
    )
    blocks = _build_sheet_blocks(
        paged_df, _PAGE_KEY[:-1], _get_display_form(sections_df, layout, axis), layout
    )
    return blocks.selectExpr("*", f"printf('%03d_%s_%d.xlsx', {name_parts}) AS path")


def _build_sheet_blocks(
    rows: DataFrame, keys: Sequence[str], wide_format: WideFormat, layout: Layout
) -> DataFrame:
    """Render rows numbered by ``row_no`` into XML blocks, partitioned by the workbook ``keys``."""
    cells = [
        _cell_xml(
            value_expr,
            isinstance(field.dataType, NumericType),
            repr(xlsx.column_letters(col_no)),
        )
        for col_no, (value_expr, field) in enumerate(
            zip(wide_format.sources, wide_format.schema, strict=True), 1
        )
    ]
    lengths = f"array({', '.join(map(longest, wide_format.sources))})"
    widths = [
        column_width(f"max(lengths[{index}]) {_sheet_window(keys)}", header, layout)
        for index, header in enumerate(wide_format.schema.names)
    ]
    return (
        _repartition_by_workbook(
            _render_blocks(rows, _sheet_keys(keys), cells, lengths=lengths), keys
        )
        .select("*", *aliased_exprs(widths=f"array({', '.join(widths)})"))
        .withColumn("headers", lit(wide_format.schema.names))
    )


def _render_blocks(
    rows: DataFrame, sheet_keys: Sequence[str], cells: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Aggregate each ``block`` of rows into ``xml``, a row count ``size`` and any ``extra_aggs``.

    Rendering is distributed across the cluster, so the task for a workbook only has to zip it.
    Blocks are compressed as they are rendered, since a full, wide sheet has gigabytes of XML.
    """
    row_xml = f"""concat_ws('', '<row r="', string(row_no), '">', {", ".join(cells)}, '</row>')"""
    block_xml = (
        "array_join(sort_array(collect_list(struct(row_no, row_xml))).row_xml, '')"
    )
    return _compress_blocks(
        rows.withColumn("block", expr(f"row_no DIV {_ROWS_PER_BLOCK}"))
        .withColumn("row_xml", expr(row_xml))
        .groupBy(*sheet_keys, "block")
        .agg(*aliased_exprs(xml=block_xml, size="count(1)", **extra_aggs))
    )


def _compress_blocks(blocks: DataFrame) -> DataFrame:
    """Compress each block's ``xml`` and record its uncompressed size in ``bytes``."""
    sized_df = blocks.selectExpr(
        "* EXCEPT (xml)", "octet_length(xml) AS bytes", "binary(xml) AS xml"
    )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *other_cols, xml = batch.columns
            compressed = [
                pa.compress(block.as_buffer(), _BLOCK_CODEC, asbytes=True)
                for block in xml
            ]
            yield pa.record_batch(
                [*other_cols, pa.array(compressed, xml.type)], batch.schema
            )

    return sized_df.mapInArrow(compress, sized_df.schema)


def _repartition_by_workbook(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by workbook across all cores.

    The partition count is explicit because Spark would choose too few from the compressed size.
    """
    return blocks.repartition(parallelism(blocks.sparkSession), *keys)


def _pack(
    blocks: DataFrame, keys: Sequence[str], folder_uri: str | None = None
) -> DataFrame:
    """Zip blocks partitioned by ``keys`` into one workbook per key, with one sheet per section.

    Each workbook is returned as ``payload``, or written to ``path`` if ``folder_uri`` is given.
    """
    schema = StructType([*blocks.select(*keys).schema, *as_struct(_PACKED_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def decompress_xml(block: dict) -> str:
        return pa.decompress(
            block["xml"], block["bytes"], _BLOCK_CODEC, asbytes=True
        ).decode()

    def write_workbook(workbook_blocks: Iterator[dict], stream: BinaryIO) -> dict:
        writer, row_count = xlsx.WorkbookWriter(stream), 0
        for line, sheet_blocks in itertools.groupby(
            workbook_blocks, itemgetter("line")
        ):
            first_block = next(sheet_blocks)
            xml = map(
                decompress_xml,
                filter(
                    itemgetter("size"), itertools.chain([first_block], sheet_blocks)
                ),
            )
            headers, widths, num_rows, num_bytes = itemgetter(
                "headers", "widths", "rows", "total"
            )(first_block)
            writer.add_sheet(line, headers, widths, num_rows, xml, num_bytes)
            row_count += num_rows
        writer.finish()
        return {"sheet_names": writer.sheet_names, "row_count": row_count}

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_blocks = (block for batch in batches for block in batch.to_pylist())
        for workbook_key, workbook_blocks in itertools.groupby(
            all_blocks, lambda block: {k: block[k] for k in keys}
        ):
            buffer = io.BytesIO()
            with (
                new_file(folder_uri, workbook_key["path"])
                if folder_uri
                else nullcontext(buffer)
            ) as stream:
                record = write_workbook(workbook_blocks, stream)
            record["payload"] = buffer.getvalue()
            yield pa.RecordBatch.from_pylist([workbook_key | record], arrow_schema)

    window = _sheet_window(keys)
    sheet_totals = aliased_exprs(
        rows=f"sum(size) {window}", total=f"sum(bytes) {window}"
    )
    sorted_df = blocks.select("*", *sheet_totals).sortWithinPartitions(
        *_sheet_keys(keys), "block"
    )
    return sorted_df.mapInArrow(pack_partition, schema)


def _sheet_keys(keys: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([*keys, "line_order", "line"]))


def _sheet_window(keys: Sequence[str]) -> str:
    return f"OVER (PARTITION BY {', '.join(_sheet_keys(keys))})"


def _cell_xml(value_expr: str, is_number: bool, letters_expr: str) -> str:
    """Return SQL for a cell's XML, given SQL for its column letters. A null value yields null."""
    tag_prefix = f"""'<c r="', {letters_expr}, string(row_no)"""
    if is_number:
        return f"""concat({tag_prefix}, '"><v>', string({value_expr}), '</v></c>')"""
    text = f"regexp_replace(string({value_expr}), r'{_INVALID_XML_CHARS}', ' ')"
    # Escape the leading underscore, or "_x0041_" would be read back as "A".
    text = f"regexp_replace({text}, '_(?=x[0-9A-Fa-f]{{4}}_)', '_x005F_')"
    for character, entity in _XML_ENTITIES.items():
        text = f"replace({text}, '{character}', '{entity}')"
    inline_str_open = """'" t="inlineStr"><is><t xml:space="preserve">'"""
    return f"concat({tag_prefix}, {inline_str_open}, {text}, '</t></is></c>')"
