"""CDC feed health metrics: late, duplicate and out-of-order changes, and inconsistencies with the ledger snapshot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

from ledgerwright.concurrency import run_concurrently
from ledgerwright.operators.ordering import OrderedGroups, histogram_quantiles
from ledgerwright.schemas import INVOICE_KEY, LINE_KEY
from ledgerwright.sources.conform import rtrim_columns
from ledgerwright.sources.extracts import Journals
from ledgerwright.sources.workspace import materialize

_DAILY_KEY = ["feed", "change_date"]


def _count_feed_anomalies(
    feed_name: str, journal: DataFrame, snapshot: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Count changes (``weight``) and anomalies per day and capture delay in seconds (``value``)."""
    changes = rtrim_columns(
        journal.select(*key, "change_id", "changed_at", "captured_at", "change_type")
    )
    deduplicated = changes.groupBy(changes.columns).agg(expr("count(*) - 1 AS repeats"))
    snapshot_keys = (
        rtrim_columns(snapshot.select(*key)).distinct().withColumn("stored", lit(True))
    )
    newest_first = [desc("changed_at"), desc("change_id")]
    annotated = (
        OrderedGroups.of(
            deduplicated.join(snapshot_keys, list(key), "left"),
            key,
            newest_first,
            gauge=changes,
        )
        .with_running_min("first_capture_since", "captured_at")
        .with_next("left_present", "change_type <> 'D'")
        .rows
    )
    return annotated.groupBy(
        lit(feed_name).alias("feed"),
        expr("date(changed_at) AS change_date"),
        expr(
            "bigint(floor(timestampdiff(MICROSECOND, changed_at, captured_at) / 1000000BD)) AS value"
        ),
    ).agg(
        expr("count(*) AS weight"),
        expr("sum(repeats) AS redelivered"),
        expr("count_if(first_capture_since < captured_at) AS overtaken"),
        expr(
            "count_if((change_type = 'I') = coalesce(left_present, stored, false)) AS inconsistent"
        ),
    )


def change_feed_health(
    journals: Journals, lines: DataFrame, headers: DataFrame
) -> DataFrame:
    """Return change counts, anomaly counts and capture delay quantiles (in seconds) per feed and change date.

    A change is ``overtaken`` if a later change to the same row was captured before it, and ``inconsistent`` if it
    inserts a row that already exists, or updates or deletes one that does not.
    """
    line_metrics, header_metrics = run_concurrently(
        lines.sparkSession,
        lambda: materialize(
            _count_feed_anomalies("line_changes", journals.lines, lines, LINE_KEY),
            "findings",
        ),
        lambda: materialize(
            _count_feed_anomalies(
                "header_changes", journals.headers, headers, INVOICE_KEY
            ),
            "findings",
        ),
    )
    metrics = line_metrics.union(header_metrics)
    anomaly_cols = ["redelivered", "overtaken", "inconsistent"]
    percentiles = {"median_delay": 50, "p99_delay": 99, "max_delay": 100}
    totals = metrics.groupBy(_DAILY_KEY).agg(
        *(F.sum(name).alias(name) for name in anomaly_cols)
    )
    return totals.join(
        histogram_quantiles(metrics, _DAILY_KEY, percentiles), _DAILY_KEY
    ).selectExpr(*_DAILY_KEY, "total AS changes", *anomaly_cols, *percentiles)
