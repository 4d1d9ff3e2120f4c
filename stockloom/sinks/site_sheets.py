"""Publish one sheet per site, with site-specific columns.

All sites share one table. Site-specific columns are stored as arrays of structs: the first struct
field is the pivot key, such as a warehouse or a date, and each remaining field is a measure that
becomes one cell.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    flatten,
    get,
    left,
    length,
    lit,
    row_number,
    size,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType, NumericType, StructField

from stockloom.folders import Folder
from stockloom.runtime import materialize
from stockloom.sinks.layouts import Layout
from stockloom.sinks.site_files import SiteFiles
from stockloom.sinks.workbooks import build_workbooks_with_site_headers
from stockloom.sources.workbooks import open_workbooks


class SiteSheet:
    """Builds a workbook named ``file_name`` for each site in ``sites``.

    For every array column in ``rows``, ``sites`` has a column of the same name listing the site's
    pivot keys, so a site with no rows still gets headers. A site's rows must fit in one sheet.
    """

    def __init__(
        self, rows: DataFrame, sites: DataFrame, layout: Layout, file_name: str
    ):
        self.rows = rows
        self.layout = layout
        self.file_name = file_name
        self.shown = rows.drop("site_id", *layout.hidden).schema.fields
        headers = concat(*[_field_headers(field, layout) for field in self.shown])
        self.sites = materialize(sites.withColumn("headers", headers))

    def files(self) -> DataFrame:
        """Return the ``file_name`` and ``payload`` of each site's workbook."""
        row_no = 1 + row_number().over(
            Window.partitionBy("site_id").orderBy(*self.layout.order)
        )
        cells = concat(*map(_field_to_cells, self.shown))
        numbered_df = self.rows.select(
            "site_id", row_no.alias("row_no"), cells.alias("cells")
        )
        workbooks_df = build_workbooks_with_site_headers(
            materialize(numbered_df), self.sites, self.layout
        )
        return workbooks_df.withColumn("file_name", lit(self.file_name))

    def publish(self, folder: Folder) -> DataFrame:
        """Write the workbooks and read their rows back, with the row position in ``place``."""
        site_files = SiteFiles(folder)
        version = site_files.next_number()
        site_files.publish(self.files)
        sheets_df = open_workbooks(site_files.read(self.file_name, since=version))
        offset, columns = lit(0), []
        for field in self.shown:
            column, cell_count = _field_from_cells(field, offset, self.layout)
            offset = offset + cell_count
            columns.append(column.alias(field.name))
        rows_df = sheets_df.join(self.sites, "site_id").selectExpr("*", "inline(rows)")
        return rows_df.filter("row_no > 1").select(
            "site_id", expr("row_no - 1 AS place"), *columns
        )


def _field_to_cells(field: StructField) -> Column:
    def to_cell(value: Column, value_field: StructField) -> Column:
        is_number = lit(isinstance(value_field.dataType, NumericType))
        return struct(value.cast("string").alias("text"), is_number.alias("is_number"))

    if not isinstance(field.dataType, ArrayType):
        return array(to_cell(col(field.name), field))
    _, *measures = field.dataType.elementType
    return flatten(
        transform(
            field.name, lambda x: array(*[to_cell(x[m.name], m) for m in measures])
        )
    )


def _field_headers(field: StructField, layout: Layout) -> Column:
    if not isinstance(field.dataType, ArrayType):
        return lit([layout.labels.get(field.name, field.name)])
    _, *measures = field.dataType.elementType
    suffixes = [lit(_measure_suffix(measure, layout)) for measure in measures]

    def build_headers(key: Column) -> Column:
        return array(*[concat(key.cast("string"), suffix) for suffix in suffixes])

    return flatten(transform(field.name, build_headers))


def _field_from_cells(
    field: StructField, offset: Column, layout: Layout
) -> tuple[Column, Column | int]:
    """Parse a field from the cells starting at ``offset``; return its value and cell count."""
    if not isinstance(field.dataType, ArrayType):
        return get("cells", offset).cast(field.dataType), 1
    key, *measures = field.dataType.elementType

    def parse_element(_: Column, index: Column) -> Column:
        start = offset + index * len(measures)
        header = get("header", start)
        key_value = left(
            header, length(header) - len(_measure_suffix(measures[0], layout))
        )
        values = [key_value, *[get("cells", start + i) for i in range(len(measures))]]
        return struct(
            *[
                v.cast(f.dataType).alias(f.name)
                for v, f in zip(values, [key, *measures])
            ]
        )

    return transform(field.name, parse_element), size(field.name) * len(measures)


def _measure_suffix(measure: StructField, layout: Layout) -> str:
    return layout.labels[measure.name].format("")
