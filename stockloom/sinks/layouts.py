"""Report layouts: column headers, sort order and sheet names."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Self

from stockloom.operators.stock import REFERENCE_WAREHOUSE


@dataclass(frozen=True)
class Layout:
    """Presentation settings for one table.

    ``labels`` maps columns to headers, or to header templates for pivoted columns. ``order`` must
    be a unique sort key. If ``for_people`` is false, rows are sorted only when the format requires
    it. ``by_line`` creates one section per product line. ``hidden`` columns are not written. If
    ``publish_empty`` is false, a run with no rows keeps the previous version.
    """

    title: str
    order: tuple[str, ...]
    labels: Mapping[str, str] = field(default_factory=dict)
    fixed_widths: Mapping[str, int] = field(default_factory=dict)
    hidden: tuple[str, ...] = ()
    by_line: bool = False
    for_people: bool = True
    publish_empty: bool = True

    def naming(self, warehouse: str) -> Self:
        """Return a copy with ``warehouse`` as the reference warehouse in the title and headers."""
        default = REFERENCE_WAREHOUSE
        labels = {
            col: label.replace(default, warehouse) for col, label in self.labels.items()
        }
        return replace(
            self, title=self.title.replace(default, warehouse), labels=labels
        )


# Report users rely on the headers, sheet names and column widths below.

LINE_REPORT = Layout(
    title="Stock",
    order=("rank",),
    labels={
        "rank": "Orden",
        "sku": "Código",
        "ean": "EAN",
        "name": "Nombre",
        "units_per_box": "U. x Caja",
        "ref_stock": "Stock VES",
    },
    fixed_widths={"Nombre": 50},
    by_line=True,
)

WATCHLIST_REPORT = Layout(
    title="Especiales",
    order=("pos",),
    labels={
        "pos": "fila",
        "sku": "codigo",
        "name": "nombre",
        "units_per_box": "u_por_caja",
        "stock_1d": "stock_ayer",
        "stock_7d": "stock_hace_1_semana",
        "reason": "motivo",
        "available": "{}_disponible",
        "delta_1d": "Diferencia_Hoy_Ayer",
    },
    fixed_widths={"nombre": 50},
)

TREND_REPORT = Layout(
    title="Historico VES",
    order=("sku",),
    labels={"sku": "codigo", "name": "nombre", "stock": "{}", "trend": "Tendencia"},
    fixed_widths={"nombre": 50, "Tendencia": 20},
    publish_empty=False,
)

CONSOLIDATED = Layout(title="Consolidado", order=("sku",), for_people=False)

PREPARED_STOCK = Layout(title="Stock", order=("report_ts", "sku"), for_people=False)

SITE_CONSOLIDATED = Layout(
    title="Consolidado",
    order=("sku",),
    labels={
        "sku": "codigo",
        "name": "nombre",
        "line": "linea",
        "price": "precio",
        "unit_kg": "can_kg_um",
        "sort_order": "orden",
        "units_per_box": "u_por_caja",
        "ref_stock": "stock_referencial",
        "stock_prev_run": "stock_antes",
        "stock_1d": "stock_ayer",
        "stock_7d": "stock_hace_una_semana",
        "total": "{}_stock_total",
        "reserved": "{}_predespacho",
        "available": "{}_disponible",
        "cell": "{}",
    },
    fixed_widths={"nombre": 50},
)
