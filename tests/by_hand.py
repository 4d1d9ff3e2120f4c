"""Row-by-row reference implementation of the cleaning rules and site jobs in plain Python."""

import json
from contextlib import suppress
from datetime import date, timedelta
from fnmatch import fnmatchcase

import pyarrow.parquet as pq
import regex

from tests.spreadsheets import read_workbook

KINDS = {
    "stock": ("REPT_STOCK_*.xlsx", []),
    "master": ("base_total.xlsx", ["sku", "name", "line"]),
    "general": ("codigos_generales.xlsx", ["sku"]),
    "special": ("codigos_especiales.xlsx", ["sku"]),
    "lines": ("lineas_a_procesar.xlsx", ["line"]),
}
MASTER_FIELDS = {
    "sku": "CODIGO codigo",
    "name": "NOMBRE nombre",
    "line": "LINEA linea",
    "ean": "COD_EAN ean",
    "ean_14": "COD_EAN_14 ean_14",
    "price": "PRECIO precio",
    "unit_kg": "CAN_KG_UM can_kg_um",
}
FIELDS = MASTER_FIELDS | {
    "sort_order": "ORDEN orden",
    "units_per_box": "UNID_MASTER u_por_caja",
    "reason": "MOTIVO motivo",
}
FIELD_BY_HEADER = {
    header: field for field, headers in FIELDS.items() for header in headers.split()
}
STOCK_COLUMN_INDEXES = {
    "sku": 1,
    "item_name": 2,
    "warehouse": 9,
    "total": 13,
    "reserved": 16,
    "available": 18,
}
FEED_FIELDS = "codigo nombre linea ean ean_14 precio can_kg_um u_por_caja stock_referencial".split()


def strip(text):
    return text and regex.sub(r"^\p{White_Space}+|\p{White_Space}+\Z", "", text)


def code(text):
    return (strip(text) or "").replace(" ", "") or None


def barcode(text):
    return (code(text) or "").removesuffix(".0")


def number(text, default=None):
    is_decimal = regex.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", strip(text) or ""
    )
    return (
        float(strip(text)) if is_decimal and abs(float(strip(text))) < 1e15 else default
    )


def quantity(text, default=0):
    return default if number(text) is None else int(number(text))


def words(text):
    return sorted(set(regex.findall(r"\P{White_Space}+", (text or "").lower())))


def parse_json_entries(body):
    try:
        pairs = json.loads(
            body, object_pairs_hook=tuple, parse_int=str, parse_float=str
        )
    except ValueError:
        return {}
    deduped = (
        {code(key): value for key, value in pairs} if isinstance(pairs, tuple) else {}
    )
    parsed = {
        sku: quantity(v, None)
        for sku, v in deduped.items()
        if sku and isinstance(v, str)
    }
    return {sku: stock for sku, stock in parsed.items() if stock is not None}


def firsts(rows, key):
    first_by_key = {}
    for row in rows:
        first_by_key.setdefault(key(row), row)
    return first_by_key


class Workbook:
    """A parsed and validated workbook from one row of ``site_workbooks``."""

    def __init__(self, file_id, site_id, file_name, landed_ts, payload):
        self.file_id, self.site_id = file_id, site_id
        self.name, self.landed_ts = file_name, landed_ts
        self.kind = next(
            (k for k, (glob, _) in KINDS.items() if fnmatchcase(file_name, glob)), None
        )
        parsed = read_workbook(payload)
        self.cells = parsed[1] if parsed else {}
        self.header = [
            strip(h) if self.kind == "master" else h for h in self.cells.get(1, [])
        ]
        if self.kind == "stock":
            self.places, header_row = STOCK_COLUMN_INDEXES, 11
            has_columns = any(len(cells) > 18 for cells in self.cells.values())
        else:
            indexes = range(len(self.header))
            self.places, header_row = (
                firsts(indexes, lambda i: FIELD_BY_HEADER.get(self.header[i])),
                1,
            )
            has_columns = self.kind and all(
                field in self.places for field in KINDS[self.kind][1]
            )
        self.status = (
            "unreadable" if not parsed else "ok" if has_columns else "missing_columns"
        )
        self.rows = [
            self._row(n) for n in self.cells if n > header_row and self.status == "ok"
        ]
        self.coded = [
            row | {"sku": code(row["sku"])} for row in self.rows if code(row["sku"])
        ]

    def _row(self, row_no):
        cells = dict(enumerate(self.cells[row_no]))
        values = {
            field: cells.get(self.places.get(field))
            for field in FIELDS | STOCK_COLUMN_INDEXES
        }
        return values | {"row_no": row_no, "cells": cells}

    def stock_rows(self):
        return [
            r | {"warehouse": strip(r["warehouse"])}
            for r in self.coded
            if strip(r["warehouse"])
        ]

    def readings(self):
        return firsts(self.stock_rows(), lambda row: (row["sku"], row["warehouse"]))

    def extras(self, row):
        known_headers = (*FIELD_BY_HEADER, "FLG_INACTIVO", "FLG_DESCONTINUADO")
        cells = [(header, row["cells"].get(i)) for i, header in enumerate(self.header)]
        return [
            (header, cell)
            for header, cell in cells
            if cell and strip(header) and header not in known_headers
        ]

    def lines(self):
        by_line = firsts(self.rows, lambda row: strip(row["line"]))
        return {
            line: row["row_no"]
            for line, row in by_line.items()
            if line and line != "ESPECIALES"
        }


class Sites:
    """Expected output of each site file job, exposed as a method named after the job."""

    def __init__(self, data_dir):
        def read_table(name):
            return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()

        self.books = [Workbook(**row) for row in read_table("site_workbooks")]
        self.json = {
            (row["site_id"], row["file_name"]): row["body"]
            for row in read_table("site_json_files")
        }
        self.master = sorted(read_table("product_master"), key=lambda row: row["pos"])

    def of(self, *kinds):
        return [book for book in self.books if book.kind in kinds]

    def workbook_scan(self):
        return [
            (b.file_id, row_no, cells)
            for b in self.books
            for row_no, cells in b.cells.items()
        ]

    def report_scan(self):
        return [
            (b.file_id, r["row_no"], b.cells[r["row_no"]])
            for b in self.of("stock")
            for r in b.rows
        ]

    def select_by_position(self):
        for book in self.of("stock"):
            for row in book.rows:
                yield book.file_id, row["row_no"], *map(row.get, STOCK_COLUMN_INDEXES)

    def standardize_headers(self):
        for book in self.of("master", "general", "special", "lines"):
            for column_no, header in enumerate(book.header, 1):
                yield book.file_id, column_no, header, FIELD_BY_HEADER.get(header)

    def require_columns(self):
        for book in self.of(*KINDS):
            missing = ", ".join(
                field for field in KINDS[book.kind][1] if field not in book.places
            )
            if book.status == "missing_columns":
                cause = (
                    f"No column for {missing}" if missing else "Fewer than 19 columns"
                )
                yield book.file_id, book.site_id, book.kind, cause

    def ensure_columns(self):
        for book in self.of("general"):
            missing = [
                field
                for field in ("sort_order", "units_per_box")
                if field not in book.places
            ]
            for row in book.coded:
                yield book.file_id, row["row_no"], row["sku"], *_catalog_numbers(
                    row
                ), missing

    def input_file_check(self):
        for book in self.of(*KINDS):
            row_count = len(book.rows) if book.status == "ok" else None
            yield book.site_id, book.kind, book.name, book.status, row_count
        present = {(book.site_id, book.kind) for book in self.books}
        required = {(book.site_id, kind) for book in self.books for kind in KINDS}
        for site_id, kind in required - present:
            yield site_id, kind, "", "missing", None

    def stock_report_ingest(self):
        for book in self.of("stock"):
            for row in book.stock_rows():
                quantities = [
                    quantity(row[name]) for name in ("total", "reserved", "available")
                ]
                lineage = book.file_id, row["row_no"], book.site_id
                yield *lineage, row["sku"], row["warehouse"], *quantities

    def stream_workbook_ingest(self):
        for book in self.of("stock"):
            readings = book.readings().values()
            units = sum(
                quantity(row["available"])
                for row in readings
                if row["warehouse"] == "VES"
            )
            status = book.status.replace("ok", "loaded")
            yield book.file_id, book.site_id, status, len(readings), units

    def master_workbook_ingest(self):
        for book in self.of("master"):
            mapped = {book.places.get(field) for field in MASTER_FIELDS}
            ignored = (None, "", "FLG_INACTIVO", "FLG_DESCONTINUADO")
            extra_columns = [
                (i, h)
                for i, h in enumerate(book.header)
                if i not in mapped and h not in ignored
            ]
            for row in book.coded:
                yield (
                    *(
                        book.site_id,
                        row["row_no"],
                        row["sku"],
                        row["name"],
                        strip(row["line"]),
                    ),
                    *(barcode(row["ean"]), barcode(row["ean_14"])),
                    *(number(row["price"], 0.0), number(row["unit_kg"], 0.0)),
                    [(header, row["cells"].get(i)) for i, header in extra_columns],
                )

    def catalog_workbook_ingest(self):
        for book in self.of("general", "special"):
            for row in book.coded:
                values = row["sku"], *_catalog_numbers(row), row["reason"] or ""
                yield book.site_id, book.kind, row["row_no"], *values, None
        for book in self.of("lines"):
            for line, row_no in book.lines().items():
                yield book.site_id, "lines", row_no, None, None, None, None, line

    def master_upsert(self):
        existing = firsts(self.master, lambda row: code(row["sku"]))
        newest_first = sorted(
            self.of("master"), key=lambda b: (b.landed_ts, b.file_id), reverse=True
        )
        incoming = firsts(
            (row for b in newest_first for row in b.coded), lambda row: row["sku"]
        )

        def coalesce_values(row, defaults):
            values = (
                (row["name"], strip(row["line"]), number(row["price"]))
                if row
                else defaults
            )
            return tuple(
                old if new is None else new
                for new, old in zip(values, defaults, strict=True)
            )

        for sku in (existing.keys() | incoming.keys()) - {None}:
            old = coalesce_values(existing.get(sku), (None, None, 0.0))
            new = coalesce_values(incoming.get(sku), old)
            change_type = "unchanged" if new == old else "updated"
            yield sku, *new, change_type if sku in existing else "inserted"

    def cross_site_stock(self):
        stock_by_sku = {}
        for site_id, books in self._newest_books().items():
            for (sku, _), row in (
                books["stock"].readings().items() if "stock" in books else ()
            ):
                stock_by_sku.setdefault(sku, {}).setdefault(site_id, []).append(
                    _quantities(row)
                )
        for sku, sites in stock_by_sku.items():
            sums = {
                site_id: list(map(sum, zip(*rows)))
                for site_id, rows in sorted(sites.items())
            }
            top_site = max(sums, key=lambda site_id: sums[site_id][2])
            stockouts = sum(available <= 0 for *_, available in sums.values())
            yield sku, len(sums), stockouts, *map(
                sum, zip(*sums.values())
            ), top_site, sums[top_site][2]

    def site_run_from_files(self):
        for site in self.running():
            sorted_skus = sorted(
                site.listed, key=lambda sku: (site.catalog_numbers(sku)[0], sku)
            )
            ranks = {}
            for line in site.lines:
                line_skus = [
                    sku
                    for sku in sorted_skus
                    if strip(site.products[sku]["line"]) == line
                ]
                ranks |= {sku: rank for rank, sku in enumerate(line_skus, 1)}
            for sku, row in site.products.items():
                yield (
                    *(
                        site.id,
                        sku,
                        row["name"],
                        strip(row["line"]),
                        site.catalog_numbers(sku)[1],
                    ),
                    *(site.held(sku)[2], *site.earlier(sku), ranks.get(sku)),
                )

    def site_run_warnings(self):
        for site in self.running():
            warehouse = next(
                (name for name in site.warehouses if "VES" in name.upper()), None
            )
            used_lines = {strip(site.products[sku]["line"]) for sku in site.listed}
            yield (
                *(site.id, site.run_date, "VES" not in site.warehouses, warehouse),
                sum(site.held(sku, warehouse)[2] for sku in site.products),
                [line for line in site.lines if line not in used_lines],
                [
                    day
                    for n in (7, 1)
                    if not site.days.get(day := site.run_date - timedelta(n))
                ],
            )

    def site_consolidated_workbooks(self):
        for site in self.running():
            for sku, row in site.products.items():
                catalog = site.general if sku in site.listed else site.special
                extras = (
                    catalog.extras(site.entries[sku]) if sku in site.entries else []
                )
                yield (
                    *(site.id, sku, row["name"], strip(row["line"]) or None),
                    *(barcode(row["ean"]), barcode(row["ean_14"])),
                    *(number(row["price"], 0.0), number(row["unit_kg"], 0.0)),
                    *(
                        *site.catalog_numbers(sku),
                        site.held(sku)[2],
                        *site.earlier(sku),
                    ),
                    [(name, *site.held(sku, name)) for name in site.warehouses],
                    sorted(site.master.extras(row) + extras),
                )

    def site_watchlist_workbooks(self):
        for site in self.running():
            for position, row in enumerate(site.special.coded, 1):
                sku, in_master = row["sku"], row["sku"] in site.products
                _, yesterday, last_week = site.earlier(sku)
                yield (
                    *(site.id, position, sku, site.products.get(sku, {}).get("name")),
                    *[
                        in_master * n
                        for n in (site.catalog_numbers(sku)[1], yesterday, last_week)
                    ],
                    row["reason"],
                    [
                        (name, in_master * site.held(sku, name)[2])
                        for name in site.warehouses
                    ],
                    in_master * (site.held(sku)[2] - yesterday),
                )

    def site_trend_workbooks(self):
        for site in self.running():
            today = site.days.get(site.run_date) or {
                s: site.held(s)[2] for s in site.products
            }
            snapshots = site.days | {site.run_date: today}
            skus = {row["sku"] for row in site.general.coded} & set().union(
                *snapshots.values()
            )
            dates = sorted(
                day for day, entries in snapshots.items() if skus & entries.keys()
            )
            for sku in skus:
                stock = [snapshots[day].get(sku, 0) for day in dates]
                trend = "➖ Sin Datos Históricos (menos de 7 días)"
                if len(dates) >= 7:
                    direction = (stock[-1] > stock[-7]) - (stock[-1] < stock[-7])
                    trend = {
                        1: "📈 Aumento",
                        -1: "📉 Disminución",
                        0: "↔️ Se Mantiene",
                    }[direction]
                name = site.products.get(sku, {}).get("name")
                yield site.id, sku, name, list(zip(dates, stock)), trend

    def site_feed_files(self):
        for site in self.running():
            for file_name, records in site.feeds().items():
                for record in records:
                    stock = record.get("almacenes")
                    stock = stock and [
                        (name, *amounts.values()) for name, amounts in stock.items()
                    ]
                    fields = map(record.get, (*FEED_FIELDS, "keywords"))
                    yield site.id, file_name, *fields, stock

    def stream_site_runs(self):
        for site_id, books in self._newest_books().items():
            reports = [book for book in self.of("stock") if book.site_id == site_id]
            last_report, snapshots = None, {}
            for book in sorted(
                reports, key=lambda book: (book.landed_ts, book.name, book.file_id)
            ):
                site = self._site(site_id, books | {"stock": book})
                if site and not (last_report and last_report.name > book.name):
                    stock = {sku: site.held(sku)[2] for sku in site.products}
                    existing = {
                        day: entries for day, entries in site.days.items() if entries
                    }
                    site.days = snapshots = (
                        {site.run_date: stock} | existing | snapshots
                    )
                    last_report, published = book, site
            for sku in published.products if last_report else ():
                yield (
                    *(
                        site_id,
                        sku,
                        last_report.file_id,
                        published.run_date,
                        published.held(sku)[2],
                    ),
                    *(
                        snapshots[published.run_date].get(sku, 0),
                        *published.earlier(sku)[1:],
                    ),
                    books["stock"].name > last_report.name,
                )

    def _newest_books(self):
        books_by_site = {}
        for book in sorted(self.of(*KINDS), key=lambda book: book.name):
            books_by_site.setdefault(book.site_id, {})[book.kind] = book
        return books_by_site

    def running(self):
        return filter(
            None, (self._site(*entry) for entry in self._newest_books().items())
        )

    def _site(self, site_id, books):
        if [book.status for book in books.values()] != ["ok"] * 5 or not books[
            "lines"
        ].lines():
            return None
        json_files = {
            name: body for (site, name), body in self.json.items() if site == site_id
        }
        return Site(site_id, json_files, **books)


class Site:
    """A site whose required inputs are all present and valid."""

    def __init__(self, site_id, json_files, stock, master, general, special, lines):
        self.id = site_id
        self.run_date = stock.landed_ts.date()
        self.lines = lines.lines()
        self.master = master
        self.general = general
        self.special = special
        self.products = firsts(master.coded, lambda row: row["sku"])
        self.entries = firsts(general.coded + special.coded, lambda row: row["sku"])
        self.listed = {row["sku"] for row in general.coded} & self.products.keys()
        self.readings = stock.readings()
        self.warehouses = sorted({warehouse for _, warehouse in self.readings})
        self.previous = parse_json_entries(json_files.get("previous_stock.json", ""))
        self.days = {}
        for name, body in json_files.items():
            if date_match := regex.fullmatch(
                r"stock_snapshot_(\d{4}-\d\d-\d\d)\.json", name
            ):
                with suppress(ValueError):
                    self.days[date.fromisoformat(date_match[1])] = parse_json_entries(
                        body
                    )

    def held(self, sku, warehouse="VES"):
        return _quantities(self.readings.get((sku, warehouse), {}))

    def feeds(self):
        """Return the records of each published feed, keyed by file name."""
        records = {sku: self._record(sku, row) for sku, row in self.products.items()}
        active_skus = [sku for sku in records if records[sku]["linea"] in self.lines]
        watchlist_skus = {row["sku"] for row in self.special.coded}
        nested_skus = [sku for sku in active_skus if sku in self.listed]
        nested_skus += [
            sku for sku in records if sku in watchlist_skus and sku not in nested_skus
        ]
        search_feed = [
            records[sku] | {"keywords": _keywords(records[sku])} for sku in active_skus
        ]
        nested_feed = [
            records[sku] | {"almacenes": self._per_warehouse(sku)}
            for sku in nested_skus
        ]
        if any(None in record.values() for record in nested_feed):
            nested_feed = []
        feeds_by_file = {
            "productos_local.json": search_feed,
            "stock_generales.json": nested_feed,
        }
        return {
            file_name: records
            for file_name, records in feeds_by_file.items()
            if records
        }

    def _record(self, sku, row):
        values = (
            *(
                sku,
                row["name"],
                strip(row["line"]),
                barcode(row["ean"]),
                barcode(row["ean_14"]),
            ),
            *(number(row["price"], 0.0), number(row["unit_kg"], 0.0)),
            *(self.catalog_numbers(sku)[1], self.held(sku)[2]),
        )
        return dict(zip(FEED_FIELDS, values, strict=True))

    def _per_warehouse(self, sku):
        quantities = {name: self.held(sku, name) for name in self.warehouses}
        return {
            name: {"total": n[0], "disponible": n[2]} for name, n in quantities.items()
        }

    def catalog_numbers(self, sku):
        return _catalog_numbers(self.entries[sku]) if sku in self.entries else (0, 1)

    def earlier(self, sku):
        lookbacks = [self.days.get(self.run_date - timedelta(n), {}) for n in (1, 7)]
        return [snapshot.get(sku, 0) for snapshot in (self.previous, *lookbacks)]


def _keywords(record):
    codes = {record[field].lower() for field in ("codigo", "ean", "ean_14")}
    return " ".join(sorted(codes.union(words(record["nombre"])) - {""}))


def _quantities(row):
    return [quantity(row.get(name)) for name in ("total", "reserved", "available")]


def _catalog_numbers(row):
    return quantity(row["sort_order"]), quantity(row["units_per_box"], 1)
