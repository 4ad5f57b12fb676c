"""Test streaming jobs with out-of-order journal records across several batches, a restart and a batch replay."""

from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerwright import Journals, Ledger, Routing
from ledgerwright.queries import monitoring_sql
from ledgerwright.queries.auditing_sql import INCREMENTAL_AUDIT
from ledgerwright.queries.close import APRIL_RUN, END_OF_APRIL, MARCH_RUN
from ledgerwright.queries.close_sql import (
    INVOICE,
    ISSUE_KEY_SQL,
    LINE_KEY_SQL,
    WITH_LEDGER,
)
from ledgerwright.schemas import ISSUE_KEY, LINE_KEY, TABLE_SCHEMAS
from ledgerwright.sources import tables
from ledgerwright.streaming import activity, alerts, landing, live, sinks
from ledgerwright.streaming.feeds import read_feed
from ledgerwright.streaming.memory import ChangeLog
from tests.support.tables import (
    assert_matches_sql,
    to_multiset,
    session_settings,
    write_rows,
)

NUM_BATCHES = 3


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def feed_in_disorder(spark, odd_dir, tmp_path, monkeypatch):
    """Return a runner that writes out-of-order batches and runs ``build_job(*feeds, job_dir)`` after each one.

    For jobs with a Python batch sink, the second batch fails after it is written but before it is committed.
    """
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    original_cleanup = sinks.discarding_intermediates
    batch_sessions = []

    @contextmanager
    def fail_after_second_batch(session):
        with original_cleanup(session):
            yield
        batch_sessions.append(session)
        if len(batch_sessions) == 2:
            raise OSError("lost the machine before the batch was recorded as done")

    monkeypatch.setattr(sinks, "discarding_intermediates", fail_after_second_batch)

    def process_available(journal_names, build_job):
        return build_job(
            *(read_feed(spark, str(input_dir), name) for name in journal_names), job_dir
        ).catch_up()

    def run(journal_names, build_job):
        for batch_id in range(NUM_BATCHES):
            for name in journal_names:
                changes = [
                    tuple(row.values())
                    for row in pq.read_table(f"{odd_dir}/{name}.parquet").to_pylist()
                ]
                Random(name).shuffle(changes)
                write_rows(
                    input_dir / f"{name}.parquet" / f"{batch_id}.parquet",
                    name,
                    changes[batch_id::NUM_BATCHES],
                )
            try:
                result_df = process_available(journal_names, build_job)
            except StreamingQueryException as exc:
                assert "lost the machine" in str(exc)
        return result_df

    return run


@pytest.fixture(scope="module")
def odd_ledger(spark, odd_dir):
    return Ledger.read(spark, odd_dir)


def test_changes_are_written_exactly_once_and_partitioned_by_date(
    feed_in_disorder, odd_dir, tmp_path
):
    landed_df = feed_in_disorder(["line_changes"], landing.land_changes)
    expected_sql = "SELECT *, changed_at::DATE AS change_date, captured_at - changed_at > INTERVAL 1 HOUR AS late FROM edits"
    assert_matches_sql(landed_df, odd_dir, f"{WITH_LEDGER} {expected_sql}")
    assert (tmp_path / "job" / "result" / "change_date=2024-04-24").is_dir()


def test_upserted_lines_match_merged_ledger(feed_in_disorder, odd_dir):
    latest_df = feed_in_disorder(["line_changes"], landing.upsert_ledger)
    active_df = latest_df.where("NOT deleted").select(
        TABLE_SCHEMAS["invoice_lines"].names
    )
    assert_matches_sql(
        active_df,
        odd_dir,
        f"{WITH_LEDGER} FROM april_lines SEMI JOIN edits USING ({LINE_KEY_SQL})",
    )
    counts_sql = f"{WITH_LEDGER} SELECT {LINE_KEY_SQL}, count(*) AS changes FROM edits GROUP BY ALL"
    assert_matches_sql(latest_df.select(*LINE_KEY, "changes"), odd_dir, counts_sql)


def test_each_miscoding_edit_raises_one_alert(
    spark, feed_in_disorder, odd_dir, odd_ledger
):
    routing = Routing.read(spark, odd_dir)
    alerts_df = feed_in_disorder(
        ["line_changes"],
        lambda feed, job_dir: alerts.audit_changes(
            feed, odd_ledger, routing, MARCH_RUN, job_dir
        ),
    )
    expected_sql = f"{monitoring_sql.WITH_MISCODING_EDITS} SELECT change_id, {ISSUE_KEY_SQL}, correct_over_acc FROM miscoding_edits"
    assert_matches_sql(
        alerts_df.select("change_id", *ISSUE_KEY, "correct_over_acc"),
        odd_dir,
        expected_sql,
    )
    assert {("ridge.desk@example.com",), (None,)} <= set(
        to_multiset(alerts_df.select("email"))
    )


def test_each_miscoded_posted_invoice_has_one_alert(
    feed_in_disorder, odd_dir, odd_ledger
):
    alerts_df = feed_in_disorder(
        ["header_changes"],
        lambda feed, job_dir: alerts.build_posting_alerts(feed, odd_ledger, job_dir),
    )
    expected_sql = f"""{WITH_LEDGER}
    SELECT {INVOICE}, min(changed_at) AS posted_at, count(DISTINCT change_id) AS postings,
        count(DISTINCT (segment, seq, sold_seq)) AS mismatches, count(DISTINCT (segment, seq)) AS trade_lines
    FROM postings JOIN all_pairs USING ({INVOICE})
    WHERE over_acct <> '' AND current_over_acc <> correct_over_acc GROUP BY ALL"""
    assert_matches_sql(alerts_df, odd_dir, expected_sql)


def test_late_edits_are_counted_in_event_time_windows(
    feed_in_disorder, odd_dir, odd_ledger
):
    windows_df = feed_in_disorder(
        ["line_changes"],
        lambda feed, job_dir: alerts.miscoding_windows(
            feed, odd_ledger, MARCH_RUN, job_dir
        ),
    )
    assert_matches_sql(windows_df, odd_dir, monitoring_sql.STREAM_MISCODING_WINDOWS)


def test_edits_after_posting_handles_out_of_order_arrival(feed_in_disorder, odd_dir):
    edits_df = feed_in_disorder(
        ["line_changes", "header_changes"], alerts.edits_after_posting
    )
    assert_matches_sql(edits_df, odd_dir, monitoring_sql.STREAM_EDITS_AFTER_POSTING)


def test_late_edits_are_merged_into_sessions(feed_in_disorder, odd_dir):
    sessions_df = feed_in_disorder(["line_changes"], activity.edit_sessions)
    assert_matches_sql(sessions_df, odd_dir, monitoring_sql.STREAM_EDIT_SESSIONS)


def test_late_header_change_retracts_stalled_release(feed_in_disorder, odd_dir):
    stalled_df = feed_in_disorder(
        ["header_changes"],
        lambda feed, job_dir: activity.stalled_releases(feed, job_dir, END_OF_APRIL),
    )
    assert_matches_sql(stalled_df, odd_dir, monitoring_sql.STREAM_STALLED_RELEASES)


def test_live_issues_match_full_audit(feed_in_disorder, odd_dir, odd_ledger):
    issues_df = feed_in_disorder(
        ["line_changes", "header_changes"],
        lambda lines, headers, job_dir: live.live_issues(
            Journals(lines, headers), odd_ledger, APRIL_RUN, job_dir
        ),
    )
    assert_matches_sql(issues_df, odd_dir, INCREMENTAL_AUDIT)


def write_daily_changes(input_dir: Path, day: int) -> None:
    """Write an invoice posting at noon and an edit to its trade-in an hour later, each duplicated."""
    posted_at = datetime(2024, 4, day, 12)
    invoice_key = ("01", "01", "01", str(day))
    edited_at = posted_at + timedelta(hours=1)
    posting = (day, posted_at, posted_at, "U", None, *invoice_key, "I", 0)
    edit = (
        day,
        edited_at,
        edited_at,
        "U",
        None,
        *invoice_key,
        1,
        "T",
        1,
        None,
        None,
        None,
        "47110",
        "101",
        None,
    )
    write_rows(
        input_dir / "header_changes.parquet" / f"{day}.parquet",
        "header_changes",
        [posting] * 2,
    )
    write_rows(
        input_dir / "line_changes.parquet" / f"{day}.parquet",
        "line_changes",
        [edit] * 2,
    )


@pytest.mark.parametrize("job", ["windows", "sessions", "upserts"])
def test_changes_are_deduplicated_without_stateful_operators(
    spark, tmp_path, odd_ledger, job
):
    build_job = {
        "windows": lambda feed, job_dir: alerts.miscoding_windows(
            feed, odd_ledger, MARCH_RUN, job_dir
        ),
        "sessions": activity.edit_sessions,
        "upserts": landing.upsert_ledger,
    }[job]
    write_daily_changes(tmp_path, 1)
    streaming_job = build_job(
        read_feed(spark, str(tmp_path), "line_changes"), str(tmp_path / "job")
    )
    query = streaming_job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert not query.lastProgress.stateOperators
    assert set(to_multiset(streaming_job.result().select("changes"))) == {(1,)}


def test_change_log_deduplicates_after_compaction_and_restart(
    spark, tmp_path, monkeypatch
):
    def make_changes(*ids):
        return spark.createDataFrame(pa.table({"change_id": list(ids)}))

    monkeypatch.setattr(tables, "MAX_PATCHES", 1)
    log = ChangeLog(spark, str(tmp_path), ["change_id"])
    for batch_id, ids in enumerate([(-5, 7), (1234,), (2**62,)]):
        log.add(make_changes(*ids), f"batch-{batch_id}")
    assert len(list(tmp_path.iterdir())) == 2
    reopened = ChangeLog(spark, str(tmp_path), ["change_id"])
    assert to_multiset(
        reopened.unseen(make_changes(-5, 7, 8, 8, 1234, 1235, 2**62))
    ) == {(8,): 1, (1235,): 1}


def test_watermark_evicts_old_state_from_running_stream(spark, tmp_path):
    write_daily_changes(tmp_path, 1)
    feeds = [
        read_feed(spark, str(tmp_path), name, horizon="2 days")
        for name in ("line_changes", "header_changes")
    ]
    job = alerts.edits_after_posting(*feeds, str(tmp_path / "job"))
    query = job.start(every="100 milliseconds")
    state_row_counts = []
    try:
        for day in (1, 10, 20):
            if day > 1:
                write_daily_changes(tmp_path, day)
            query.processAllAvailable()
            state_row_counts.append(
                sum(
                    operator.numRowsTotal
                    for operator in query.lastProgress.stateOperators
                )
            )
    finally:
        query.stop()
    assert to_multiset(job.result().select("posting_id", "change_id")) == {
        (day, day): 1 for day in (1, 10, 20)
    }
    assert state_row_counts[0] == state_row_counts[1] == state_row_counts[2] > 0
