"""Check that jobs that reuse the audited invoices avoid repeated scans of the full history."""

from collections import Counter
from datetime import datetime

import pytest

from ledgerwright import Journals, Ledger, audit_accounts
from ledgerwright.operators import key_filters
from ledgerwright.operators.repair import plan_rollback
from ledgerwright.plans.working import WorkingLedger
from ledgerwright.queries import repairing, repairing_sql
from ledgerwright.queries.close import APRIL_RUN
from ledgerwright.sources import tables, workspace
from ledgerwright.sources.files import write_new_folder
from ledgerwright.streaming.feeds import read_feed
from ledgerwright.streaming.live import live_issues
from tests.support.tables import (
    assert_matches_sql,
    to_multiset,
    session_settings,
    write_tables,
)

NOON = datetime(2024, 4, 1, 12)


@pytest.fixture(autouse=True)
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(key_filters, "MIN_FILTERED_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def scans(monkeypatch):
    """Return a function that counts a source table's scans across the plans of all DataFrames written so far."""
    scanned_tables = []

    def record_scans_and_write(df, *write_args):
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName() == "LogicalRelation":
                scanned_tables.append(
                    leaf.relation().location().rootPaths().head().getName()
                )
        write_new_folder(df, *write_args)

    for module in (tables, workspace):
        monkeypatch.setattr(module, "write_new_folder", record_scans_and_write)
    return lambda table: Counter(scanned_tables)[f"{table}.parquet"]


@pytest.fixture(scope="module")
def broken_dir(tmp_path_factory):
    """Write synthetic miscoded open deals with null keys, null strings, duplicates and trailing spaces."""

    def make_deal_lines(
        invoice, segment=1, seq=1, sold_seq=1, sale_acct="41010", sale_cc="302"
    ):
        segment_key = ("01", "01", "02", invoice, segment)
        return [
            (*segment_key, "T", seq, None, None, None, "11111", "1  "),
            (*segment_key, "L", sold_seq, "S  ", sale_acct, sale_cc, None, None),
            (*segment_key, "M", 1, None, None, None, "11111", "1  "),
        ]

    lines = [
        *make_deal_lines("copied") * 3,
        *make_deal_lines("padded  "),
        *make_deal_lines("no seq", seq=None),
        *make_deal_lines("no sold seq", sold_seq=None),
        *make_deal_lines("no sale account", sale_acct=None),
        *make_deal_lines("other rule", sale_cc="102"),
        *make_deal_lines("no segment", segment=None),
        *make_deal_lines(None),
    ]
    deleted = [make_deal_lines("padded")[0], make_deal_lines("copied")[2]]
    return write_tables(
        tmp_path_factory.mktemp("broken"),
        {
            "invoice_lines": lines,
            "invoice_headers": [(*line[:4], "P", None) for line in lines],
            "units": [("01", "01", "S", "U", None)] * 2,
            "account_rules": [("1U", "USED", "470001"), ("3U", "USED", "470001")],
            "line_changes": [
                (change_id, NOON, NOON, "D", None, *line, None)
                for change_id, line in enumerate(deleted)
            ]
            * 2,
        },
    )


def follow(spark, data_dir, job_dir):
    feeds = Journals(
        *(
            read_feed(spark, data_dir, name)
            for name in ("line_changes", "header_changes")
        )
    )
    return live_issues(feeds, Ledger.read(spark, data_dir), APRIL_RUN, str(job_dir))


def test_live_issues_scan_history_once_at_startup_and_keep_only_audited_line_types(
    spark, broken_dir, tmp_path, scans
):
    ledger = Ledger.read(spark, broken_dir)
    job = follow(spark, broken_dir, tmp_path)
    assert to_multiset(job.result()) == to_multiset(audit_accounts(ledger, APRIL_RUN))
    startup_scans = scans("invoice_lines"), scans("invoice_headers")

    unresolved_invoices = [
        "copied",
        "no seq",
        "no sold seq",
        "no sale account",
        "other rule",
    ]
    assert to_multiset(job.catch_up().select("invoice")) == {
        (invoice,): 1 for invoice in unresolved_invoices
    }
    assert startup_scans == (1, 1)
    working_lines_df = WorkingLedger(ledger, f"{tmp_path}/ledger").read().lines
    assert set(to_multiset(working_lines_df.select("line_type"))) == {("L",), ("T",)}


def test_live_issues_handle_empty_ledger(spark, empty_dir, tmp_path):
    assert follow(spark, empty_dir, tmp_path).catch_up().isEmpty()


def test_repair_and_rollback_share_one_scan_for_audited_lines(spark, odd_dir, scans):
    assert_matches_sql(
        repairing.undo_corrections(spark, odd_dir),
        odd_dir,
        repairing_sql.UNDO_CORRECTIONS,
    )
    assert scans("invoice_headers") == 1 and 0 < scans("invoice_lines") <= 6


def test_plan_rollback_scans_sold_lines_once_and_uses_their_units(
    spark, broken_dir, scans
):
    ledger = Ledger.read(spark, broken_dir)
    issues_df = workspace.materialize(
        audit_accounts(ledger, APRIL_RUN).replace("S", "another", "sold_unit"), "issues"
    )
    audit_scans = scans("invoice_lines")
    rollback_df = workspace.materialize(
        plan_rollback(issues_df, ledger, ["3U"]), "rollback"
    )
    assert scans("invoice_lines") - audit_scans == 1
    assert rollback_df.where("restored").count() == 3


def test_rollback_handles_null_keys_null_strings_and_duplicates(spark, broken_dir):
    restored = (True, "11111", "1")
    not_restored = (False, "47000", "102")
    assert to_multiset(
        repairing.undo_corrections(spark, broken_dir).select(
            "invoice", "restored", "over_acct", "over_cc"
        )
    ) == {
        ("copied", *restored): 1,
        ("padded", *restored): 1,
        ("no sale account", *restored): 1,
        ("no sold seq", *not_restored): 1,
        ("other rule", *not_restored): 1,
    }


def test_rollback_of_empty_ledger_returns_no_rows(spark, empty_dir):
    assert repairing.undo_corrections(spark, empty_dir).isEmpty()
