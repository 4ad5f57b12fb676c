"""Forecast weekly miscodings per branch for audit workload planning."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    struct,
    trunc,
)

from ledgerwright.analytics.rates import aggregate_daily_counts
from ledgerwright.operators.pairs import count_auditable_pairs, sum_pair_counts
from ledgerwright.sources.extracts import Ledger
from ledgerwright.sources.workspace import materialize

SHARE_WEEKS = 26
TREND_WEEKS = 12
LEVEL_WEEKS = 4
# Fraction of the recent trend that is expected to continue.
DAMPING = 0.5


def weekly_miscodings(ledger: Ledger) -> DataFrame:
    """Count ``miscoded`` pairs by branch code and ``week_start`` (a Monday)."""
    daily = aggregate_daily_counts(
        count_auditable_pairs(ledger).where("miscoded > 0"), "branch"
    )
    return sum_pair_counts(
        daily, "branch", trunc("invoice_date", "week").alias("week_start")
    ).drop("pairs")


def _weekly_mean(min_lag: int, max_lag: int) -> Column:
    """Return the mean count over an inclusive range of ``weeks_ago``, treating missing weeks as 0."""
    return expr(
        f"sum(if(weeks_ago BETWEEN {min_lag} AND {max_lag}, miscoded, 0)) / {max_lag - min_lag + 1}"
    )


def forecast_weeks(
    weekly: DataFrame, first_week: date, horizon_weeks: int = 4
) -> DataFrame:
    """Return weekly ``forecast`` and ``actual`` counts per branch, forecasting only from data before ``first_week``.

    A single branch's series is too noisy to show a trend, so the forecast is top-down: total volume is estimated
    from its recent level and trend, then allocated by each branch's share over a longer window.
    """
    if first_week.weekday() != 0:
        raise ValueError(f"{first_week} is not a Monday")
    weekly = materialize(weekly, "weekly").withColumn(
        "weeks_ago", datediff(lit(first_week), "week_start") / 7
    )
    history = weekly.where("weeks_ago > 0")
    level = _weekly_mean(1, LEVEL_WEEKS)
    baseline = _weekly_mean(1, SHARE_WEEKS)
    trend = (level - _weekly_mean(LEVEL_WEEKS + 1, TREND_WEEKS)) / (TREND_WEEKS / 2)
    overall = history.select(
        struct(level.alias("level"), trend.alias("growth"), baseline.alias("usual"))
    ).scalar()

    volume_expr = f"greatest(overall.level + {DAMPING} * overall.growth * (ahead + {(LEVEL_WEEKS + 1) / 2}), 0)"
    return (
        history.groupBy("branch")
        .agg(baseline.alias("usual"))
        .withColumn("overall", overall)
        .withColumn("ahead", explode(lit(list(range(horizon_weeks)))))
        .withColumn("week_start", date_add(lit(first_week), 7 * col("ahead")))
        .join(weekly, ["branch", "week_start"], "left")
        .selectExpr(
            "branch",
            "week_start",
            "coalesce(miscoded, 0) AS actual",
            f"coalesce(try_divide(usual, overall.usual), 0) * {volume_expr} AS forecast",
        )
    )
