"""Check that the task count scales with ledger size while task size stays bounded."""

import pytest

from ledgerwright.queries import auditing, decoding, learning, steps
from ledgerwright.sources import task_sizes
from ledgerwright.sources.extracts import read_table
from tests.support.tables import write_tables


def write_ledger(data_dir, num_lines):
    rows = [
        ("01", "01", "02", str(i), 1, "L", 1, f"S{i}", "41010", "102", "", "")
        for i in range(num_lines)
    ]
    return write_tables(data_dir, {"invoice_lines": rows})


@pytest.fixture
def session(spark, monkeypatch):
    monkeypatch.setattr(task_sizes, "SPLIT_BYTES", 16 * 1024)
    return spark.newSession()


def test_input_splits_and_partitions_scale_with_table_size(session, tmp_path):
    def get_partition_counts(num_lines):
        df = read_table(
            session, write_ledger(tmp_path / str(num_lines), num_lines), "invoice_lines"
        )
        return df.rdd.getNumPartitions(), int(
            session.conf.get(task_sizes.PARTITIONS_SETTING)
        )

    assert all(
        large >= 3 * small
        for small, large in zip(
            get_partition_counts(15_000), get_partition_counts(60_000)
        )
    )


def test_task_sizing_skips_small_tables_and_preserves_user_config(session, tmp_path):
    user_conf = {
        task_sizes.SPLIT_SETTING: "1g",
        task_sizes.PARTITION_SETTING: "1g",
        task_sizes.PARTITIONS_SETTING: "3",
    }
    read_table(session, write_ledger(tmp_path / "small", 10), "invoice_lines")
    assert not any(session.conf.get(key, None) for key in user_conf)
    for key, value in user_conf.items():
        session.conf.set(key, value)
    read_table(session, write_ledger(tmp_path / "large", 15_000), "invoice_lines")
    assert {key: session.conf.get(key) for key in user_conf} == user_conf


@pytest.mark.parametrize(
    "query",
    [
        steps.lookup_correction,
        learning.miscoding_risk_model,
        decoding.escape_cell,
        learning.suggest_accounts,
        auditing.rule_usage,
        decoding.compose_account,
        decoding.composite_key,
    ],
)
def test_full_ledger_queries_configure_task_sizes(session, tmp_path, query):
    query(session, write_ledger(tmp_path, 2000))
    assert int(session.conf.get(task_sizes.SPLIT_SETTING)) == task_sizes.SPLIT_BYTES
    assert (
        int(session.conf.get(task_sizes.PARTITION_SETTING))
        == task_sizes.PARTITION_BYTES
    )
