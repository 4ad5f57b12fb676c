"""Episode detection uses few shuffles, spreads hot keys across tasks, and returns the same results on either path."""

import re
from dataclasses import replace
from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from ledgerwright import Journals, Ledger
from ledgerwright.analytics import episodes
from ledgerwright.operators import ordering
from ledgerwright.queries import loading, loading_sql
from tests.support.tables import (
    assert_matches_sql,
    to_multiset,
    session_settings,
    write_tables,
)


@pytest.fixture
def shuffle_keys(spark, monkeypatch, capsys):
    """Yield a function listing the last partition key column of each shuffle in the plan for miscoded intervals."""
    monkeypatch.setattr(
        episodes, "materialize", materialize_spy := Mock(wraps=episodes.materialize)
    )

    def get_shuffle_keys():
        materialize_spy.call_args.args[0].explain()
        return re.findall(
            r"Exchange hashpartitioning\(.*?(\w+)#\d+L?, \d+\)", capsys.readouterr().out
        )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield get_shuffle_keys


def test_steps_within_segment_or_invoice_share_one_shuffle(
    spark, odd_dir, shuffle_keys
):
    assert_matches_sql(
        loading.miscoding_episodes(spark, odd_dir),
        odd_dir,
        loading_sql.MISCODING_EPISODES,
    )
    keys = shuffle_keys()
    assert 0 < len(keys) <= 8 and keys.count("since") == 1 and "seq" not in keys


def test_heavily_duplicated_rows_are_aggregated_before_shuffle(
    spark, odd_dir, shuffle_keys, monkeypatch
):
    def add_duplicates(df, condition):
        return df.union(
            df.where(condition).limit(1).crossJoin(spark.range(2000)).drop("id")
        )

    monkeypatch.setattr(ordering, "MIN_HOT_GROUP_ROWS", 1000)
    ledger = Ledger.read(spark, odd_dir)
    journals = Journals.read(spark, odd_dir)
    lines = add_duplicates(ledger.lines, "line_type = 'T'")
    headers = add_duplicates(ledger.headers, "status_code = 'P'")
    result = episodes.miscoding_episodes(
        replace(ledger, lines=lines, headers=headers), journals
    )
    assert_matches_sql(result, odd_dir, loading_sql.MISCODING_EPISODES)
    assert shuffle_keys().count("since") == 4


def test_episodes_match_sql_when_only_hot_groups_are_sliced(
    spark, odd_dir, forced_slicing, monkeypatch
):
    monkeypatch.setattr(
        episodes, "in_hot_group", lambda df, group_cols: F.hash(*group_cols) > 0
    )
    assert_matches_sql(
        loading.miscoding_episodes(spark, odd_dir),
        odd_dir,
        loading_sql.MISCODING_EPISODES,
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_in_hot_group_flags_hot_key_with_few_false_positives(spark, hot_key):
    skewed_df = spark.range(300_000).selectExpr(
        f"if(id % 5 = 0, {hot_key}, id) AS deal"
    )
    non_skewed_df = skewed_df.where(~ordering.in_hot_group(skewed_df, ["deal"]))
    assert (
        non_skewed_df.where(f"deal <=> {hot_key}").isEmpty()
        and non_skewed_df.count() > 230_000
    )
    assert ordering.in_hot_group(non_skewed_df, ["deal"]) is None


def test_handles_null_keys_and_conflicting_records(spark, tmp_path):
    # These malformed records are synthetic test data.
    def make_line(invoice, segment, line_type, seq, stock_no, account=None):
        return (
            "01",
            "01",
            "02",
            invoice,
            segment,
            line_type,
            seq,
            stock_no,
            None,
            "102",
            account,
            "102",
        )

    noon = datetime(2024, 4, 1, 12)
    segments = [
        ("no seq", 1),
        ("no segment", None),
        (None, 1),
        ("rivals", 1),
        ("padded", 1),
    ]
    trade_lines = [
        make_line("no seq", 1, "T", None, "A", "11111"),
        make_line("no segment", None, "T", 1, "A", "11111"),
        make_line(None, 1, "T", 1, "A", "11111"),
        make_line("rivals", 1, "T", 1, "A", "47000"),
        make_line("rivals", 1, "T", 1, "B", "11111"),
        make_line("padded  ", 1, "T", 1, None, "11111"),
    ]
    tables = {
        "invoice_lines": trade_lines * 2
        + [make_line(*segment, "L", 1, "S") for segment in segments],
        "invoice_headers": [
            ("01", "01", "02", invoice, "P", None) for invoice, _ in segments
        ],
        "units": [("01", "01", "S", "N", None)] * 2,
        "account_rules": [("1N", "NEW", "470001")],
        "line_changes": [
            (
                1,
                noon,
                noon,
                "U",
                None,
                *make_line("padded", 1, "T", 1, None, "47000"),
                None,
            )
        ]
        * 2,
    }
    result = loading.miscoding_episodes(spark, write_tables(tmp_path, tables))
    assert to_multiset(
        result.select("invoice", "seq", "episode", "closed_at", "outcome")
    ) == {
        ("no seq", None, 1, None, "open"): 1,
        ("rivals", 1, 1, None, "open"): 1,
        ("padded", 1, 1, noon, "mended"): 1,
    }


def test_empty_ledger_has_no_episodes(spark, empty_dir):
    assert loading.miscoding_episodes(spark, empty_dir).isEmpty()
