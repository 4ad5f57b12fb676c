"""Ingestion jobs: load text exports, merge change journals and validate new extracts."""

import uuid

from pyspark.sql import DataFrame

from ledgerwright.operators.changes import (
    TableLayout,
    merge_tracked,
    get_active_rows,
    table_to_tracked_rows,
)
from ledgerwright.operators.validation import find_defects, summarize_defects
from ledgerwright.plans.outputs import Outputs
from ledgerwright.sources.exports import (
    LINE_SCHEMA,
    filter_accepted_records,
    parse_exports,
    filter_rejected_records,
)
from ledgerwright.sources.extracts import read_raw_table
from ledgerwright.sources.tables import StoredTable


def load_exports(exports: DataFrame, outputs: Outputs, tag: str) -> DataFrame:
    """Load valid export records and quarantine invalid ones. ``tag`` only labels the load and may be reused.

    Each record replaces any row with the same ``record_id`` in either table, so the load is idempotent: reloading
    creates no duplicates, a corrected record is removed from quarantine, and a partial load can be retried.
    Returns every record loaded so far, with either its rejection ``reason`` or its parsed line columns.
    """
    parsed_records = parse_exports(exports)
    load_tag = f"{tag}-{uuid.uuid4().hex}"
    outputs.exported_lines.upsert(
        filter_accepted_records(parsed_records), load_tag, touched=exports
    )
    outputs.quarantine.upsert(
        filter_rejected_records(parsed_records), load_tag, touched=exports
    )
    loaded_records = outputs.exported_lines.read().unionByName(
        outputs.quarantine.read(), allowMissingColumns=True
    )
    return loaded_records.select("record_id", "reason", *LINE_SCHEMA.names)


def validate_ledger(data_dir: str, outputs: Outputs, tag: str) -> DataFrame:
    """Write the keys of an extract's invalid records and return the number of rows that failed each check.

    The tables are read with their stored schemas, so a column type mismatch raises instead of being cast.
    """
    tables = (
        read_raw_table(outputs.spark, data_dir, name)
        for name in ("invoice_lines", "invoice_headers", "units")
    )
    return summarize_defects(outputs.defects.replace(find_defects(*tables), tag))


class Replica:
    """A persisted replica of a source table, initialised from ``extract`` and updated from its change journal."""

    def __init__(self, extract: DataFrame, layout: TableLayout, path: str) -> None:
        self._extract = extract
        self._layout = layout
        self._table = StoredTable(extract.sparkSession, path)

    def merge(self, changes: DataFrame, tag: str) -> DataFrame:
        """Merge a batch of changes, then write and return the table. Changes may be late, out of order or duplicated."""
        self._table.supersede(
            merge_tracked(self._tracked(), changes, self._layout), tag
        )
        return self.read()

    def read(self) -> DataFrame:
        """Return the active rows as of the last completed merge."""
        return get_active_rows(self._tracked(), self._layout)

    def _tracked(self) -> DataFrame:
        return (
            self._table.read()
            if self._table.exists()
            else table_to_tracked_rows(self._extract, self._layout)
        )
