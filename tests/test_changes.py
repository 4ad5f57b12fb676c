import pytest
from pyspark.sql.functions import dayofyear

from ledgerwright.operators.changes import HEADER_LAYOUT, LINE_LAYOUT
from ledgerwright.plans.loads import Replica
from ledgerwright.queries.loading_sql import MERGE_HEADER_CHANGES, MERGE_LINE_CHANGES
from ledgerwright.sources.extracts import read_table
from tests.support.tables import assert_matches_sql, session_settings


@pytest.mark.parametrize(
    ("table", "journal", "layout", "statement"),
    [
        ("invoice_lines", "line_changes", LINE_LAYOUT, MERGE_LINE_CHANGES),
        ("invoice_headers", "header_changes", HEADER_LAYOUT, MERGE_HEADER_CHANGES),
    ],
    ids=["lines", "headers"],
)
@pytest.mark.parametrize(
    "threshold", ["10m", "3k"], ids=["shuffled whole", "only changed keys shuffled"]
)
def test_merge_handles_late_and_duplicate_batches(
    spark, odd_dir, tmp_path, table, journal, layout, statement, threshold
):
    extract = read_table(spark, odd_dir, table)
    changes = read_table(spark, odd_dir, journal)
    is_recent = dayofyear("changed_at") > 106
    for batch_id, batch_filter in enumerate([is_recent, ~is_recent, ~is_recent]):
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            merged = Replica(extract, layout, str(tmp_path)).merge(
                changes.where(batch_filter), f"batch-{batch_id}"
            )
    assert_matches_sql(merged, odd_dir, statement)
