"""Reference stock forecasts and stockout risk per SKU.

Both jobs train on history up to a *cutoff* and predict the latest ``horizon`` snapshot dates.
They return actuals alongside predictions, so every run is also a backtest.
"""

from bisect import bisect_left
from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, exp, lit

from stockloom.functions.base import aliased_exprs
from stockloom.inventory import Inventory, Source
from stockloom.jobs import job
from stockloom.operators.axes import Axis
from stockloom.operators.history import with_stock_movements
from stockloom.runtime import create_local_df, materialize

HORIZON = 7

_FORECAST_SCHEMA = (
    "sku string, snapshot_date date, baseline bigint, actual bigint, forecast double"
)
_RISK_SCHEMA = "sku string, stock bigint, sold_out boolean, risk double"

# Demand cannot be observed on out-of-stock days, and a restock masks that day's sales.
_IS_SELLING = "move <= 0 AND stock - move > 0"
_DEMAND_AGGREGATES = {
    "units_sold": f"sum(if({_IS_SELLING}, -move, 0))",
    "days_selling": f"sum(if({_IS_SELLING}, move_days, 0))",
    "days_empty": "sum(if(stock - move <= 0, move_days, 0))",
    "refills": "count_if(move > 0)",
    "refills_from_empty": "count_if(move > 0 AND stock - move <= 0)",
}
_RESTOCK_AGGREGATES = {
    "last_stocked": "max(if(stock > 0, snapshot_date, NULL))",
    "refill_units": "max(if(move > 0, move, NULL))",
    "refill_level": "avg(if(move > 0, stock - move, NULL))",
}
_DAILY_DEMAND = "coalesce(try_divide(units_sold, days_selling), 0) AS daily_demand"

# The risk features are discretized, so any amount of history aggregates to fewer than a thousand
# distinct examples with exact counts, and the cost of fitting is independent of data size.
_RISK_FEATURES = {
    "log_cover": "round(ln(least(greatest(periods_of_cover, 0.05), 50)) * 10) / 10",
    "runs_empty": "round((refills_from_empty + 0.5d) / (refills + 1) * 8) / 8",
}
_RISK_TERMS = ("log_cover", "runs_empty", "log_cover * runs_empty")


@job
def stock_forecast(
    spark: SparkSession, source: Source, horizon: int = HORIZON
) -> DataFrame:
    """Forecast each SKU's reference stock from its sales and restock history.

    Stock falls at the SKU's mean daily demand. Once it reaches the typical restock level and the
    typical delay has elapsed, it rises by the restock quantity. ``baseline`` is the stock at the
    cutoff and serves as a naive forecast for comparison.
    """
    inventory = Inventory.of(spark, source)
    dates = Axis.of(inventory.entries, "snapshot_date").values
    if len(dates) <= horizon:
        return create_local_df(spark, [], _FORECAST_SCHEMA)
    cutoff, *forecast_dates = (f"DATE '{day}'" for day in dates[-horizon - 1 :])

    def build_stock_sql(day: str) -> str:
        return f"max(stock) FILTER (WHERE snapshot_date = {day})"

    cutoff_filter = f"FILTER (WHERE snapshot_date <= {cutoff})"
    history_aggs = {
        name: f"{expr} {cutoff_filter}"
        for name, expr in (_DEMAND_AGGREGATES | _RESTOCK_AGGREGATES).items()
    }
    targets = [
        f"struct({day} AS snapshot_date, {build_stock_sql(day)} AS actual)"
        for day in forecast_dates
    ]
    agg_exprs = aliased_exprs(
        **history_aggs,
        baseline=build_stock_sql(cutoff),
        targets=f"array({', '.join(targets)})",
    )

    stockout_days = (
        f"if(baseline > 0, 0, coalesce(datediff({cutoff}, last_stocked) - 1, 0))"
    )
    remaining_delay = (
        f"try_divide(days_empty - {stockout_days}, refills) - {stockout_days}"
    )
    days_to_restock = f"try_divide(baseline - refill_level, daily_demand) + {remaining_delay} AS refill_in"
    days_ahead = f"datediff(snapshot_date, {cutoff})"
    depleted_stock = (
        f"greatest(baseline - daily_demand * {days_ahead}, least(baseline, 0))"
    )
    stock_at_restock = "greatest(baseline - daily_demand * greatest(refill_in, 0), 0)"
    sold_since_restock = f"daily_demand * ({days_ahead} - greatest(refill_in, 1))"
    replenished_stock = (
        f"greatest({stock_at_restock} + refill_units - {sold_since_restock}, 0)"
    )
    return (
        with_stock_movements(inventory.points)
        .groupBy("sku")
        .agg(*agg_exprs)
        .filter("baseline IS NOT NULL")
        .selectExpr("*", _DAILY_DEMAND, days_to_restock)
        .selectExpr("*", "inline(targets)")
        .selectExpr(
            "sku",
            "snapshot_date",
            "baseline",
            "actual",
            f"if({days_ahead} >= refill_in, {replenished_stock}, {depleted_stock}) AS forecast",
        )
    )


@job
def stockout_risk(
    spark: SparkSession, source: Source, horizon: int = HORIZON
) -> DataFrame:
    """Estimate the stockout probability of each in-stock SKU at the reference warehouse.

    A logistic regression is trained on earlier periods with two features: stock cover, and how
    often the SKU is restocked only after running out.
    """
    inventory = Inventory.of(spark, source)
    dates = Axis.of(inventory.entries, "snapshot_date").values
    if len(dates) <= horizon:
        return create_local_df(spark, [], _RISK_SCHEMA)
    examples = materialize(_build_risk_examples(inventory.points, dates, horizon))
    is_current = col("period_end") == dates[-horizon - 1]
    risk = _fit_risk_model(examples.filter(~is_current))
    return examples.filter(is_current).select(
        "sku", "stock", "sold_out", risk.alias("risk")
    )


def _build_risk_examples(
    points: DataFrame, dates: Sequence[date], horizon: int
) -> DataFrame:
    """Build point-in-time features and a next-period label for each SKU in stock at a period end.

    Periods of ``horizon`` snapshot dates are counted back from the latest date. Missing dates make
    some periods span more calendar days than others.
    """
    period_ends = sorted(dates[::-horizon])
    next_end = dict(zip(period_ends, period_ends[1:], strict=False))
    periods = [
        (day, end := period_ends[bisect_left(period_ends, day)], next_end.get(end))
        for day in dates
    ]
    schema = "snapshot_date date, period_end date, next_end date"
    calendar = broadcast(create_local_df(points.sparkSession, periods, schema))

    closing_stock = "max(stock) FILTER (WHERE snapshot_date = period_end)"
    sku_window = "OVER (PARTITION BY sku ORDER BY period_end)"
    sells_out = (
        f"lead(period_end) {sku_window} = next_end AND lead(lowest) {sku_window} <= 0"
    )
    next_demand = "daily_demand * datediff(next_end, period_end)"
    return (
        with_stock_movements(points)
        .join(calendar, "snapshot_date")
        .groupBy("sku", "period_end", "next_end")
        .agg(
            *aliased_exprs(
                stock=closing_stock, lowest="min(stock)", **_DEMAND_AGGREGATES
            )
        )
        .select(
            "sku",
            "period_end",
            "next_end",
            "stock",
            *aliased_exprs(sold_out=f"coalesce({sells_out}, false)"),
            *aliased_exprs(
                **{name: f"sum({name}) {sku_window}" for name in _DEMAND_AGGREGATES}
            ),
        )
        .filter("stock > 0 AND next_end IS NOT NULL")
        .selectExpr(
            "*",
            _DAILY_DEMAND,
            f"coalesce(try_divide(stock, {next_demand}), double('inf')) AS periods_of_cover",
        )
        .select(
            "sku", "period_end", "stock", "sold_out", *aliased_exprs(**_RISK_FEATURES)
        )
    )


def _fit_risk_model(examples: DataFrame) -> Column:
    """Fit the model and return its prediction as a column expression over the features."""
    bins = examples.groupBy(*_RISK_FEATURES).agg(
        *aliased_exprs(
            weight="count(1)", label="(count_if(sold_out) + 0.01d) / (count(1) + 0.02d)"
        )
    )
    # There are few bins, so sort them in a single partition to make the fit exactly reproducible.
    bins = materialize(bins.repartition(1).sortWithinPartitions(*_RISK_FEATURES))
    if bins.isEmpty():
        # Without training data, use a prior that gives 50% risk at exactly one period of cover.
        return F.expr("1 / (1 + exp(log_cover))")
    features = array_to_vector(array(*map(F.expr, _RISK_TERMS)))
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=1e-3
    )
    model = regression.fit(bins.withColumn("features", features))
    weighted_terms = zip(_RISK_TERMS, model.coefficients.tolist(), strict=True)
    log_odds = sum(
        (F.expr(term) * weight for term, weight in weighted_terms), lit(model.intercept)
    )
    return 1 / (1 + exp(-log_odds))
