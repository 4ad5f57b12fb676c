import json
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerwright import AuditRun, Journals, Ledger, cli
from ledgerwright.plans import schedule
from ledgerwright.plans.backfill import HistoryBackfill
from ledgerwright.plans.snapshots import (
    create_snapshot,
    refresh_snapshot,
    update_snapshot,
)
from ledgerwright.queries.repairing_sql import WEEKDAY_RUNS
from ledgerwright.schemas import ISSUE_COLUMNS
from ledgerwright.sources import tables
from ledgerwright.sources.conform import SchemaError
from tests.support import worked_examples
from tests.support.tables import assert_matches_sql, to_multiset, write_tables
from tests.support.worked_examples import RUN, make_trade_change

EXPECTED_SUMMARY = {
    "run_date": date(2024, 3, 31),
    "issues": 15,
    "invoiced_issues": 2,
    "lines_repaired": 10,
    "lines_skipped": 1,
    "unrouted_issues": 3,
    "recipients": 3,
    "messages": 4,
}


def read_outputs(outputs):
    return [
        to_multiset(table.read())
        for table in (outputs.issues, outputs.lines, outputs.worklists, outputs.outbox)
    ]


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


@pytest.fixture
def crash_before_completing(monkeypatch):
    """Return a function that makes a write fail once, after writing its data files but before its commit marker."""

    def inject_failure(*path_parts):
        original_create = tables.create_empty_file

        def fail_once(spark, path):
            if all(part in path for part in path_parts):
                monkeypatch.undo()
                raise OSError("lost the machine")
            original_create(spark, path)

        monkeypatch.setattr(tables, "create_empty_file", fail_once)

    return inject_failure


def test_existing_snapshot_is_overwritten_by_refresh_but_not_by_create(ledger, outputs):
    initial_rows = to_multiset(create_snapshot(ledger, RUN, outputs))
    with pytest.raises(FileExistsError):
        create_snapshot(ledger, AuditRun(date(2030, 1, 1)), outputs)
    assert to_multiset(outputs.issues.read()) == initial_rows

    refresh_snapshot(replace(ledger, rules=ledger.rules.limit(0)), RUN, outputs)
    assert (
        outputs.issues.read().isEmpty()
        and outputs.issues.read().columns == ISSUE_COLUMNS
    )
    assert [
        version_dir.name for version_dir in Path(outputs.issues.path).iterdir()
    ] == ["v000002"]


def test_incremental_audit_rejects_earlier_lookback_cutoff(
    spark, ledger, examples_dir, outputs
):
    with pytest.raises(ValueError, match="full refresh"):
        update_snapshot(
            ledger,
            Journals.read(spark, examples_dir),
            RUN,
            replace(RUN, lookback_days=90),
            outputs,
        )


def test_schedule_skips_weekends():
    assert [
        run.run_date.day
        for run in schedule.weekday_runs(date(2024, 4, 26), date(2024, 4, 29))
    ] == [26, 29]


def test_schedule_resumes_from_failed_run(
    spark, odd_dir, outputs, crash_before_completing
):
    extract = Ledger.read(spark, odd_dir)
    journals = Journals.read(spark, odd_dir)
    runs = schedule.weekday_runs(date(2024, 4, 24), date(2024, 4, 25))
    crash_before_completing("branch_summaries", "2024-04-25")
    with pytest.raises(OSError, match="lost the machine"):
        schedule.run_schedule(extract, journals, runs, outputs)

    summaries = schedule.run_schedule(extract, journals, runs, outputs)
    assert_matches_sql(
        summaries,
        odd_dir,
        f"SELECT * FROM ({WEEKDAY_RUNS}) WHERE run_date <= DATE '2024-04-25'",
    )
    with pytest.raises(ValueError, match="already at 2024-04-25"):
        schedule.run_schedule(extract, journals, [AuditRun(date(2024, 4, 23))], outputs)


def test_late_arriving_change_is_applied_in_next_run(
    spark, ledger, examples_dir, outputs, tmp_path
):
    monday, tuesday = schedule.weekday_runs(date(2024, 3, 25), date(2024, 3, 26))
    schedule.run_schedule(ledger, Journals.read(spark, examples_dir), [monday], outputs)

    void_change = (
        1,
        datetime(2024, 3, 25, 9),
        datetime(2024, 3, 26, 9),
        "U",
        None,
        "01",
        "01",
        "02",
        "1018",
        "X",
        0,
    )
    updated_journals = Journals.read(
        spark, write_tables(tmp_path / "grown", {"header_changes": [void_change]})
    )
    summaries = schedule.run_schedule(
        ledger, updated_journals, [monday, tuesday], outputs
    ).where("branch = '02'")
    assert set(to_multiset(summaries.select("run_date", "lines_skipped"))) == {
        (monday.run_date, 1),
        (tuesday.run_date, 0),
    }


@pytest.mark.parametrize("max_patches", [100, 1], ids=["appended", "folded"])
def test_late_changes_overwrite_repairs_but_stale_and_duplicate_changes_do_not(
    spark, ledger, outputs, tmp_path, monkeypatch, max_patches
):
    def make_journals(name, changes):
        return Journals.read(
            spark, write_tables(tmp_path / name, {"line_changes": changes})
        )

    def make_change(change_id, hour, change_type, invoice, account):
        return make_trade_change(
            change_id,
            datetime(2024, 3, 25, hour),
            invoice,
            account,
            change_type,
            late=timedelta(days=1),
        )

    monkeypatch.setattr(tables, "MAX_PATCHES", max_patches)
    monday, tuesday = schedule.weekday_runs(date(2024, 3, 25), date(2024, 3, 26))
    on_time = [make_change(1, 10, "U", "1016", "77777")]
    late = [
        make_change(2, 9, "D", "1001", None),
        make_change(3, 9, "U", "1002", "88888"),
        make_change(4, 9, "U", "1016", "66666"),
    ]
    schedule.run_schedule(ledger, make_journals("monday", on_time), [monday], outputs)
    schedule.run_schedule(
        ledger, make_journals("tuesday", on_time + late), [monday, tuesday], outputs
    )

    is_changed = "line_type = 'T' AND invoice IN ('1001', '1002', '1016')"
    lines = schedule.working_ledger(ledger, outputs).read().lines.where(is_changed)
    assert set(to_multiset(lines.select("invoice", "over_acct"))) == {
        ("1002", "48530"),
        ("1016", "47110"),
    }
    assert to_multiset(
        outputs.issues.read().where(is_changed).select("invoice", "current_over_acc")
    ) == {("1002", "88888101"): 1}


def test_backfill_resumes_and_reprocesses_individual_periods(ledger, tmp_path):
    def collect_issues(backfill):
        return set(to_multiset(backfill.read().select("period", "invoice", "aged_out")))

    HistoryBackfill(ledger, RUN, str(tmp_path)).audit_periods(["2024-02"])
    resumed = HistoryBackfill(ledger, RUN, str(tmp_path))
    assert resumed.unfinished_periods() == ["2024-03", "2024-04", "undated"]
    resumed.complete(periods_per_pass=2)
    other_period_issues = {
        ("2024-02", "1004", True),
        ("2024-04", "1020", False),
        ("undated", "1005", True),
    }
    assert collect_issues(resumed) == other_period_issues | {("2024-03", "1003", False)}
    assert list(tmp_path.glob("history/*/period=undated/*.parquet"))

    reprocessed = HistoryBackfill(
        replace(ledger, rules=ledger.rules.limit(0)), RUN, str(tmp_path)
    )
    reprocessed.audit_periods(["2024-03"])
    assert collect_issues(reprocessed) == other_period_issues
    assert reprocessed.unfinished_periods() == []


@pytest.fixture
def command(spark, tmp_path, capsys):
    def run_cli(job, data_dir, *extra_args):
        cli.main(
            [
                job,
                "--data",
                data_dir,
                "--out",
                str(tmp_path / "out"),
                "--run-date",
                "2024-03-31",
                *extra_args,
            ]
        )
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_cli


@pytest.fixture
def settings_file(tmp_path):
    path = tmp_path / "settings.json"
    path.write_text(
        json.dumps(
            {
                "reviewer": "journals@example.com",
                "wanted_columns": ["STATUS", "INVOICE"],
            }
        )
    )
    return str(path)


def test_cli_prints_summary_for_each_job(command, examples_dir, settings_file):
    assert command("cycle", examples_dir, "--settings", settings_file) == [
        {**EXPECTED_SUMMARY, "run_date": "2024-03-31"}
    ]
    assert {"check_name": "invalid_date", "failed": 1} in command(
        "validate", examples_dir
    )
    assert {"period": "undated", "count": 1} in command("backfill", examples_dir)
    assert {"status": "Invoiced", "count": 2} in command("follow", examples_dir)


def test_missing_input_column_fails_before_any_write(command, settings_file, tmp_path):
    data_dir = write_tables(tmp_path / "data", worked_examples.build())
    routes_path = f"{data_dir}/routes.parquet"
    pq.write_table(pq.read_table(routes_path).drop_columns("email"), routes_path)
    with pytest.raises(SchemaError, match=r"routes lacks the column\(s\) email"):
        command("cycle", data_dir, "--settings", settings_file)
    assert not (tmp_path / "out").exists()
