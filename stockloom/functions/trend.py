"""Classification of stock as rising, falling or steady for the trend report."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import when


class TrendLabels(NamedTuple):
    """Display labels for the trend report."""

    rising: str = "📈 Aumento"
    falling: str = "📉 Disminución"
    steady: str = "↔️ Se Mantiene"
    no_history: str = "➖ Sin Datos Históricos (menos de 7 días)"


TREND_LABELS = TrendLabels()


def trend_label(
    latest: Column, baseline: Column, labels: TrendLabels = TREND_LABELS
) -> Column:
    """Label the stock trend relative to ``baseline``, which is null if history is too short."""
    return (
        when(baseline.isNull(), labels.no_history)
        .when(latest > baseline, labels.rising)
        .when(latest < baseline, labels.falling)
        .otherwise(labels.steady)
    )
