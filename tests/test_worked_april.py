"""Tests for the change journal queries, using hand-computed April changes to the example invoices."""

from datetime import date, datetime, timedelta

import pytest

from ledgerwright import Journals
from ledgerwright.plans.repairs import repair_changed_ledger
from ledgerwright.plans.snapshots import create_snapshot
from ledgerwright.queries import auditing, insights, loading
from tests.support import worked_examples
from tests.support.tables import to_multiset, write_tables
from tests.support.worked_examples import (
    NEW,
    RUN,
    MISCODED_GL_ACCOUNT,
    Example,
    make_header_change,
    make_sale_change,
    make_trade_change,
)


def day(day_of_month, hour=9):
    """Return a timestamp in April 2024. April 1 is a Monday."""
    return datetime(2024, 4, day_of_month, hour)


LINE_CHANGES = [
    make_trade_change(1, day(1), "1007", "11111", late=timedelta(days=2)),
    make_trade_change(2, day(2), "1007", "47110"),
    make_trade_change(2, day(2), "1007", "47110"),
    make_trade_change(
        3, day(1), "1015", "47110", kind="I", late=timedelta(microseconds=-1)
    ),
    make_trade_change(4, day(1), "1016", None, kind="D", late=timedelta(seconds=7)),
    make_sale_change(5, day(2), "1001", "108"),
    make_trade_change(6, day(4), "1002", "22222"),
]
HEADER_CHANGES = [
    make_header_change(11, day(3), "1002", "I"),
    make_header_change(12, day(3), "1013", "X"),
    make_header_change(13, day(5, 17), "1009", "P", kind="I"),
    make_header_change(14, day(8, 16), "1009", "I"),
    make_header_change(15, day(8, 16), "1010", "P", kind="I"),
    make_header_change(16, day(8, 17), "1010", "I"),
]


@pytest.fixture(scope="module")
def april(tmp_path_factory):
    tables = worked_examples.build() | {
        "line_changes": LINE_CHANGES,
        "header_changes": HEADER_CHANGES,
    }
    return write_tables(tmp_path_factory.mktemp("april"), tables)


@pytest.fixture(params=["whole groups", "sliced groups"])
def any_slicing(request):
    if request.param == "sliced groups":
        request.getfixturevalue("forced_slicing")


def rows(df, *columns):
    return sorted(to_multiset(df.select(*columns)).elements(), key=str)


def test_stale_corrections_are_rejected_and_stored_separately(
    spark, april, ledger, outputs
):
    create_snapshot(ledger, RUN, outputs)
    outcomes_df = repair_changed_ledger(
        ledger, Journals.read(spark, april), outputs, "april"
    )
    expected_refusals = [
        ("1001", "sale_edited"),
        ("1002", "not_open"),
        ("1013", "not_open"),
    ]
    expected_refusals += [("1015", "line_edited"), ("1016", "line_gone")]
    assert (
        rows(outcomes_df.where("outcome <> 'applied'"), "invoice", "outcome")
        == expected_refusals
    )
    assert rows(outputs.refusals.read(), "invoice", "outcome") == expected_refusals

    account_by_invoice = dict(
        rows(outputs.lines.read().where("line_type = 'T'"), "invoice", "over_acct")
    )
    assert [
        account_by_invoice.get(invoice) for invoice in ("1001", "1002", "1016", "1014")
    ] == ["99999", "22222", None, "48530"]


def test_snapshot_diff_classifies_issues_after_one_month(spark, april):
    assert rows(
        auditing.snapshot_diff(spark, april).where("state <> 'unchanged'"),
        "invoice",
        "state",
    ) == [
        ("1001", "changed"),
        ("1002", "changed"),
        ("1003", "aged_out"),
        ("1013", "resolved"),
        ("1015", "resolved"),
        ("1016", "resolved"),
    ]


def test_posted_while_miscoded_uses_account_as_of_posting_time(spark, april):
    posted_df = auditing.posted_while_miscoded(spark, april)
    assert rows(posted_df, "invoice", "posted_at", "current_over_acc") == [
        ("1002", day(3), "99999901")
    ]


def test_reverted_account_has_three_versions_and_one_revert(spark, april):
    history_df = loading.line_account_history(spark, april).where(
        "invoice IN ('1007', '1016')"
    )
    assert rows(
        history_df,
        "invoice",
        "version",
        "over_acct",
        "valid_from",
        "valid_to",
        "changed_by",
    ) == [
        ("1007", 1, "47110", None, day(1), None),
        ("1007", 2, "11111", day(1), day(2), "u1"),
        ("1007", 3, "47110", day(2), None, "u2"),
        ("1016", 1, "99999", None, day(1), None),
    ]
    reverts_df = loading.reverted_edits(spark, april)
    assert rows(reverts_df, "invoice", "undone_acct", "edited_by", "reverted_by") == [
        ("1007", "11111", "u1", "u2")
    ]


def test_invoice_open_over_weekend_can_miss_every_repair_run(spark, april):
    assert rows(insights.repair_window(spark, april), "*") == [
        ("01", 2, 3600, 71 * 3600, 1)
    ]


def test_miscoding_episodes_start_and_end_at_triggering_edits(
    spark, april, any_slicing
):
    episodes_df = loading.miscoding_episodes(spark, april).where(
        "invoice <= '1002' OR outcome <> 'open'"
    )
    assert rows(episodes_df, "invoice", *episodes_df.columns[-7:]) == [
        ("1001", 1, None, None, None, None, False, "open"),
        ("1002", 1, None, None, None, None, True, "open"),
        ("1007", 1, day(1), "u1", day(2), "u2", False, "mended"),
        ("1013", 1, None, None, day(3), "u12", False, "withdrawn"),
        ("1015", 1, None, None, day(1), "u3", False, "mended"),
        ("1016", 1, None, None, day(1), "u4", False, "withdrawn"),
    ]


def test_late_duplicate_and_inconsistent_changes_are_counted_by_day(
    spark, april, any_slicing
):
    health_df = (
        loading.change_feed_health(spark, april)
        .where("feed = 'line_changes'")
        .drop("feed")
    )
    assert rows(health_df, "*") == [
        (date(2024, 4, 1), 3, 0, 1, 1, 7, 172_800, 172_800),
        (date(2024, 4, 2), 2, 1, 0, 0, 0, 0, 0),
        (date(2024, 4, 4), 1, 0, 0, 0, 0, 0, 0),
    ]


def test_spike_is_scored_against_trailing_four_week_baseline(spark, tmp_path):
    correct_account = ("47110", "101")
    accounts_by_date = {
        20240101: [MISCODED_GL_ACCOUNT],
        20240102: [
            MISCODED_GL_ACCOUNT,
            correct_account,
            correct_account,
            correct_account,
            correct_account,
        ],
        20240130: [MISCODED_GL_ACCOUNT] * 4,
    }
    examples = [
        Example(f"{ymd}{index}", "01", "I", ymd, account, [NEW])
        for ymd, accounts in accounts_by_date.items()
        for index, account in enumerate(accounts)
    ]
    spikes_df = insights.miscoding_spikes(
        spark, write_tables(tmp_path, worked_examples.build(examples))
    )
    assert rows(spikes_df.drop("branch"), "*") == [
        (date(2024, 1, 1), 1, 1, 0, 0, None),
        (date(2024, 1, 2), 5, 1, 1, 1, None),
        (date(2024, 1, 30), 4, 4, 5, 1, 4.0),
    ]
