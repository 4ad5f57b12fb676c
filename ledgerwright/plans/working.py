"""A persisted ledger that ingests changes and repairs incrementally, at a cost proportional to the affected data."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from ledgerwright.concurrency import run_concurrently
from ledgerwright.operators.audit import (
    filter_sale_lines,
    prefilter_records_by_invoices,
    prefilter_units,
)
from ledgerwright.operators.changes import (
    HEADER_LAYOUT,
    LINE_LAYOUT,
    TableLayout,
    get_active_rows,
    changes_to_tracked_rows,
    table_to_tracked_rows,
)
from ledgerwright.operators.key_filters import prefilter_by_keys
from ledgerwright.operators.repair import update_lines
from ledgerwright.schemas import INVOICE_KEY, LINE_KEY, UNIT_KEY
from ledgerwright.sources.blocks import build_block_filter, cluster_by_block
from ledgerwright.sources.conform import rtrim_columns
from ledgerwright.sources.extracts import Journals, Ledger
from ledgerwright.sources.tables import StoredTable
from ledgerwright.sources.workspace import materialize

_EXTRACT = "extract"


def _init_repair_count(tracked_rows: DataFrame) -> DataFrame:
    return tracked_rows.withColumn("repairs", lit(0))


def _current(row_versions: DataFrame, layout: TableLayout) -> DataFrame:
    """Return the latest version of each row: the newest change, with ties broken by the highest repair count."""
    state = struct("changed_at", "change_id", "repairs", "deleted", *layout.values)
    return (
        row_versions.groupBy(layout.key)
        .agg(F.max(state).alias("state"))
        .select(*layout.key, "state.*")
    )


class WorkingLedger:
    """A merge-on-read ledger: the extract is written once, clustered by invoice block, and row versions are appended.

    A repair is a row version that keeps the timestamp and ID of the source change it corrects. Any newer change
    therefore replaces the whole row, even if it arrives late, while an older or duplicate change preserves the repair.
    Writes are idempotent per tag, and the ledger can be read as of any write.
    The extract is sorted within each file to avoid a shuffle; files get disjoint key ranges during compaction.
    """

    def __init__(self, extract: Ledger, output_dir: str) -> None:
        self._extract = extract
        self._spark = extract.lines.sparkSession
        self._lines, self._headers, self._units = (
            StoredTable(self._spark, f"{output_dir}/{name}")
            for name in ("invoice_lines", "invoice_headers", "units")
        )

    def take(self, changes: Journals, tag: str) -> None:
        """Ingest a batch of changes, which may be late, out of order or duplicated."""
        units = cluster_by_block(rtrim_columns(self._extract.units), UNIT_KEY)
        run_concurrently(
            self._spark,
            lambda: self._append(
                self._lines, self._extract.lines, changes.lines, LINE_LAYOUT, tag
            ),
            lambda: self._append(
                self._headers,
                self._extract.headers,
                changes.headers,
                HEADER_LAYOUT,
                tag,
            ),
            lambda: self._units.replace_once(lambda: units, _EXTRACT),
        )

    def part(self, invoices: DataFrame, tag: str) -> Ledger:
        """Return the subset of the ledger needed to audit ``invoices``, as of the batch ingested under ``tag``.

        Headers are filtered exactly. Lines may include a few from other invoices, which the audit ignores.
        """
        block_filter = build_block_filter(invoices, INVOICE_KEY)

        def materialize_active_rows(latest_rows: DataFrame) -> DataFrame:
            return materialize(latest_rows.where("NOT deleted"), "ledger-part")

        line_versions = prefilter_records_by_invoices(
            self._lines.read(tag).where(block_filter).where("line_type IN ('L', 'T')"),
            invoices,
        )
        header_versions = prefilter_by_keys(
            self._headers.read(tag).where(block_filter), invoices, INVOICE_KEY
        )
        lines, headers = run_concurrently(
            self._spark,
            lambda: materialize_active_rows(_current(line_versions, LINE_LAYOUT)),
            lambda: materialize_active_rows(
                _current(header_versions, HEADER_LAYOUT).join(
                    invoices, INVOICE_KEY, "left_semi"
                )
            ),
        )
        sale_lines = filter_sale_lines(lines)
        units = prefilter_units(
            self._units.read().where(build_block_filter(sale_lines, UNIT_KEY)),
            sale_lines,
        )
        return replace(
            self._extract,
            lines=lines,
            headers=get_active_rows(headers, HEADER_LAYOUT),
            units=units,
        )

    def repair(self, part: Ledger, updates: DataFrame, tag: str) -> None:
        """Apply ``updates`` to the lines returned by :meth:`part` and append them as new row versions."""
        candidate_lines = prefilter_by_keys(part.lines, updates, LINE_KEY)
        repaired_lines = update_lines(candidate_lines, updates, "inner").withColumn(
            "repairs", col("repairs") + 1
        )
        self._lines.append(cluster_by_block(repaired_lines, INVOICE_KEY), tag)

    def read(self) -> Ledger:
        """Return the current state of the full ledger."""
        lines, headers = (
            get_active_rows(_current(table.read(), layout), layout)
            for table, layout in (
                (self._lines, LINE_LAYOUT),
                (self._headers, HEADER_LAYOUT),
            )
        )
        return replace(self._extract, lines=lines, headers=headers)

    @staticmethod
    def _append(
        table: StoredTable,
        extract: DataFrame,
        changes: DataFrame,
        layout: TableLayout,
        tag: str,
    ) -> None:
        if table.has(tag):
            return
        if not table.exists():
            table.create(
                cluster_by_block(
                    _init_repair_count(table_to_tracked_rows(extract, layout)),
                    INVOICE_KEY,
                ),
                _EXTRACT,
            )
        elif table.is_fragmented():
            table.supersede(
                cluster_by_block(
                    _current(table.read(), layout), INVOICE_KEY, layout.key
                ),
                f"before-{tag}",
            )
        table.append(
            cluster_by_block(
                _init_repair_count(changes_to_tracked_rows(changes, layout)),
                INVOICE_KEY,
            ),
            tag,
        )
