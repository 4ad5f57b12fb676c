"""Backfill the audit over all invoiced history, partitioned by accounting month so it can be resumed or partly rerun."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StringType, StructType

from ledgerwright.functions.dates import accounting_period, ymd_to_date
from ledgerwright.functions.statuses import INVOICED_CODE
from ledgerwright.operators.audit import (
    distinct_headers,
    find_mismatches,
    in_scope,
    project_issues,
)
from ledgerwright.settings import AuditRun
from ledgerwright.sources.extracts import Ledger
from ledgerwright.sources.lookups import inline_lookup
from ledgerwright.sources.tables import StoredTable

_PERIOD_SCHEMA = StructType().add("period", StringType())


class HistoryBackfill:
    """Maintains the history table under ``output_dir`` and a checkpoint of the completed periods.

    The ``aged_out`` column flags issues that are too old for ``run`` to report.
    """

    def __init__(self, ledger: Ledger, run: AuditRun, output_dir: str) -> None:
        self._ledger = ledger
        self._run = run
        self._spark = ledger.lines.sparkSession
        self._period = accounting_period(ymd_to_date("invoice_ymd"))
        self._history = StoredTable(
            self._spark,
            f"{output_dir}/history",
            ["period"],
            ["period"],
            self._audit([]).schema,
        )
        self._finished = StoredTable(
            self._spark,
            f"{output_dir}/finished_periods",
            ["period"],
            schema=_PERIOD_SCHEMA,
        )

    def unfinished_periods(self) -> list[str]:
        """Return the periods (months or ``undated``) that have invoiced deals but have not been audited."""
        invoiced_headers = self._ledger.headers.where(
            col("status_code") == INVOICED_CODE
        )
        periods = (
            invoiced_headers.select("invoice_ymd")
            .distinct()
            .select(self._period.alias("period"))
            .distinct()
        )
        if self._finished.exists():
            periods = periods.subtract(self._finished.read())
        return sorted(row.period for row in periods.collect())

    def audit_periods(self, periods: Sequence[str]) -> None:
        """Audit ``periods`` in one pass and overwrite only their partitions, even when no issues are found."""
        periods_df = inline_lookup(
            self._spark, [(period,) for period in periods], _PERIOD_SCHEMA
        )
        tag = f"pass-{len(self._history.versions()) + 1}"
        self._history.upsert(
            self._audit(periods).hint("rebalance", "period"), tag, touched=periods_df
        )
        self._finished.upsert(periods_df, tag)

    def complete(self, periods_per_pass: int = 36) -> DataFrame:
        """Audit all pending periods and return the history table. An interruption loses at most the current pass."""
        for periods in batched(self.unfinished_periods(), periods_per_pass):
            self.audit_periods(periods)
        return self.read()

    def read(self) -> DataFrame:
        """Return the issues for all periods audited so far."""
        return self._history.read_or_empty()

    def _audit(self, periods: Sequence[str]) -> DataFrame:
        invoices = distinct_headers(
            self._ledger.headers.where(self._period.isin(list(periods))),
            [INVOICED_CODE],
        )
        extra_columns = {
            "period": self._period,
            "aged_out": ~coalesce(in_scope(self._run), lit(False)),
        }
        return project_issues(
            find_mismatches(self._ledger, invoices).withColumns(extra_columns),
            list(extra_columns),
        )
