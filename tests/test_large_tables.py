"""Force large-table code paths on small tables and check that they shuffle fewer rows and return the same results."""

from dataclasses import replace
from unittest.mock import Mock

import pytest

from ledgerwright import Journals, Ledger, audit_accounts
from ledgerwright.analytics import deals, workload
from ledgerwright.operators import changes, key_filters, repair, validation
from ledgerwright.plans import repairs, schedule, snapshots
from ledgerwright.plans.working import WorkingLedger
from ledgerwright.queries import auditing, auditing_sql
from ledgerwright.queries.close import APRIL_RUN, MARCH_RUN
from ledgerwright.schemas import INVOICE_KEY, LINE_KEY
from ledgerwright.sources.workspace import materialize
from tests.support.tables import assert_matches_sql, to_multiset, session_settings

NUM_DEALS = 20_000
NUM_LINES = 2 * NUM_DEALS
NUM_OPEN_DEALS = 100


@pytest.fixture(autouse=True)
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(key_filters, "MIN_FILTERED_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def history(spark):
    """A ledger of deals with one sold line and one miscoded trade-in. All but the first few were invoiced long ago."""
    scope_exprs = ("'01' company", "'01' division")
    ids_df = spark.range(NUM_DEALS, numPartitions=1)
    invoice_exprs = (*scope_exprs, "'02' branch", "string(id) invoice")
    lines = ids_df.selectExpr("id", "explode(array('L', 'T')) line_type").selectExpr(
        *(
            *invoice_exprs,
            "1 segment",
            "line_type",
            "1 seq",
            "concat(line_type, id, ' ') stock_no",
        ),
        *("'41010' sale_acct", "'102' sale_cc", "'11111' over_acct", "'111' over_cc"),
    )
    headers = ids_df.selectExpr(
        *invoice_exprs,
        f"if(id < {NUM_OPEN_DEALS}, 'P', 'I') status_code",
        "20200101 invoice_ymd",
    )
    units = ids_df.selectExpr(
        *scope_exprs,
        "concat('L', id, '  ') stock_no",
        "'N' unit_type",
        "'7' salesperson",
    )
    rules = spark.sql("SELECT '1N' rule_id, 'NEW' sold_type, '470001' acct_prefix")
    return Ledger(
        *(materialize(df, "history") for df in (lines, headers, units, rules))
    )


@pytest.fixture(scope="module")
def no_changes(spark, empty_dir):
    return Journals.read(spark, empty_dir)


@pytest.fixture(scope="module")
def open_issues(history):
    return materialize(audit_accounts(history, MARCH_RUN), "issues")


@pytest.fixture
def shuffled_rows(spark, history, request):
    """Yield a function returning the total shuffle records written so far by the current test's jobs."""
    sc = spark.sparkContext
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()

    def count_shuffled_rows():
        jvm_sc.listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(request.node.name))
        stage_ids = {
            stage_id
            for job in jobs
            for stage_id in job.stageIds
            if tracker.getStageInfo(stage_id)
        }
        return sum(
            jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
            for stage_id in stage_ids
        )

    sc.setLocalProperty("spark.jobGroup.id", request.node.name)
    yield count_shuffled_rows
    sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("cells", [2**20, 1], ids=["selective", "overfull"])
def test_key_filter_has_no_false_negatives(spark, monkeypatch, cells):
    monkeypatch.setattr(key_filters, "_CELLS", cells)
    df = spark.range(2000, numPartitions=1).selectExpr("nullif(id % 1000, 7) AS number")
    keys_df = df.where("number < 300 OR number IS NULL")
    assert (
        to_multiset(keys_df)
        <= to_multiset(key_filters.prefilter_by_keys(df, keys_df, ["number"]))
        <= to_multiset(df)
    )
    assert to_multiset(keys_df) <= to_multiset(
        key_filters.prefilter_by_keys(
            df, keys_df.selectExpr("int(number) number"), ["number"]
        )
    )


def test_audit_shuffles_only_in_scope_rows(history, shuffled_rows):
    assert len(audit_accounts(history, MARCH_RUN).collect()) == NUM_OPEN_DEALS
    assert 0 < shuffled_rows() < NUM_LINES / 10


def test_prefiltered_audit_matches_sql(spark, odd_dir):
    assert_matches_sql(
        auditing.audit_accounts(spark, odd_dir), odd_dir, auditing_sql.AUDIT_ACCOUNTS
    )


def test_working_ledger_shuffles_only_affected_invoices(
    history, no_changes, tmp_path, shuffled_rows
):
    working = WorkingLedger(history, str(tmp_path))
    working.take(no_changes, "first")
    subset = working.part(
        history.headers.where("status_code = 'P'").select(INVOICE_KEY), "first"
    )
    assert subset.lines.count() == 2 * NUM_OPEN_DEALS
    assert 0 < shuffled_rows() < NUM_LINES / 10


def test_merge_shuffles_only_hashes_for_lines_with_unique_keys(
    history, no_changes, shuffled_rows
):
    lines = history.lines.union(history.lines.where("invoice = '5'"))
    merged = changes.merge_tracked(
        changes.table_to_tracked_rows(lines, changes.LINE_LAYOUT),
        no_changes.lines,
        changes.LINE_LAYOUT,
    )
    assert merged.toArrow().num_rows == NUM_LINES
    assert 0 < shuffled_rows() < 1.1 * NUM_LINES


def test_revalidating_and_applying_corrections_shuffles_only_affected_lines(
    history, no_changes, shuffled_rows
):
    account_exprs = (
        "over_acct old_acct",
        "over_cc old_cc",
        "'47000' new_acct",
        "'102' new_cc",
    )
    updates = history.lines.where(
        f"line_type = 'T' AND invoice < {NUM_OPEN_DEALS}"
    ).selectExpr(*LINE_KEY, *account_exprs)
    assert to_multiset(
        repair.revalidate_corrections(updates, history, no_changes).select("outcome")
    ) == {("applied",): NUM_OPEN_DEALS}
    account_counts = to_multiset(
        repair.apply_account_updates(history.lines, updates).select("over_acct")
    )
    assert account_counts == {
        ("47000",): NUM_OPEN_DEALS,
        ("11111",): NUM_LINES - NUM_OPEN_DEALS,
    }
    assert 0 < shuffled_rows() < NUM_LINES / 10


def test_scheduled_run_does_not_shuffle_history(
    history, no_changes, outputs, shuffled_rows
):
    assert (
        schedule.run_schedule(history, no_changes, [MARCH_RUN], outputs)
        .first()
        .lines_repaired
        == NUM_OPEN_DEALS
    )
    assert 0 < shuffled_rows() < NUM_LINES / 10


def test_deal_families_runs_connected_components_only_on_deals_sharing_units(
    history, monkeypatch
):
    monkeypatch.setattr(
        deals,
        "connected_components",
        components_spy := Mock(wraps=deals.connected_components),
    )
    lines = history.lines.where("invoice < 50").replace("L1 ", "T0", "stock_no")
    issues = history.units.where("stock_no IN ('L0  ', 'L99  ')").selectExpr(
        "*", "rtrim(stock_no) AS sold_unit"
    )
    family_sizes = to_multiset(
        deals.deal_families(lines, issues).select("family_units", "family_issues")
    )
    assert family_sizes == {(3, 1): 3, (2, 0): 96}
    assert components_spy.call_args.args[0].count() == 1


def test_snapshot_diff_does_not_shuffle_history(
    history, no_changes, open_issues, shuffled_rows
):
    current_ledger = changes.ledger_part(
        history, no_changes, snapshots.invoices_to_audit(open_issues)
    )
    assert to_multiset(
        workload.snapshot_diff(open_issues, current_ledger, APRIL_RUN).select("state")
    ) == {("unchanged",): NUM_OPEN_DEALS}
    assert 0 < shuffled_rows() < NUM_LINES / 10


def test_validation_shuffles_only_keys_hashes_and_invalid_records(
    history, shuffled_rows
):
    orphan_lines = history.lines.where("invoice = '5'").replace("01", None, "company")
    defects = validation.find_defects(
        history.lines.union(orphan_lines).union(orphan_lines),
        history.headers,
        history.units,
    )
    expected = {
        ("line_without_header", 1): 2,
        ("repeated_line", 1): 2,
        ("sold_without_unit", 1): 1,
    }
    assert to_multiset(defects.select("check_name", "failed")) == expected
    assert 0 < shuffled_rows() < 4.1 * NUM_LINES


def test_update_snapshot_does_not_shuffle_history(
    history, no_changes, open_issues, outputs, shuffled_rows
):
    cdc_exprs = (
        "1L change_id",
        "timestamp_ntz'2024-04-02' changed_at",
        "'D' change_type",
    )
    journals = Journals(
        no_changes.lines,
        history.headers.where("invoice = '5'").selectExpr("*", *cdc_exprs),
    )
    outputs.issues.create(open_issues, MARCH_RUN.tag)
    assert (
        snapshots.update_snapshot(
            history, journals, MARCH_RUN, APRIL_RUN, outputs
        ).count()
        == NUM_OPEN_DEALS - 1
    )
    assert 0 < shuffled_rows() < NUM_LINES / 10


def test_trade_chain_depth_skips_completed_chains_in_later_iterations(
    history, shuffled_rows
):
    lines = history.lines.replace("L1 ", "T0", "stock_no")
    assert to_multiset(deals.trade_chain_depth(lines).select("depth")) == {
        (0,): NUM_DEALS - 1,
        (1,): NUM_DEALS - 1,
        (2,): 1,
    }
    assert 0 < shuffled_rows() < 9.5 * NUM_LINES


def test_verify_repair_does_not_shuffle_history(history, open_issues, shuffled_rows):
    updates = repair.corrections(open_issues.where("invoice <> '5'"))
    corrected_ledger = replace(
        history, lines=repair.apply_account_updates(history.lines, updates)
    )
    assert [
        row.invoice
        for row in repair.verify_repair(
            corrected_ledger, open_issues, MARCH_RUN
        ).collect()
    ] == ["5"]
    assert 0 < shuffled_rows() < NUM_LINES / 10


def test_rollback_shuffles_only_repaired_lines(
    history, open_issues, outputs, shuffled_rows
):
    outputs.issues.create(open_issues, MARCH_RUN.tag)
    outputs.lines.create(
        repair.apply_account_updates(history.lines, repair.corrections(open_issues)),
        MARCH_RUN.tag,
    )
    rolled_back = repairs.roll_back_rules(history, ["1N"], outputs, "rollback")
    assert to_multiset(rolled_back.select("restored", "over_acct")) == {
        (True, "11111"): NUM_OPEN_DEALS
    }
    assert 0 < shuffled_rows() < NUM_LINES / 10


def test_working_ledger_shuffles_affected_rows_once_and_repair_shuffles_only_corrected_rows(
    history, no_changes, open_issues, tmp_path, shuffled_rows
):
    working = WorkingLedger(history, str(tmp_path))
    working.take(no_changes, "first")
    subset = working.part(history.headers.select(INVOICE_KEY), "first")
    working.repair(subset, repair.corrections(open_issues), "repaired")
    assert 0 < shuffled_rows() < 3.1 * NUM_LINES
    assert to_multiset(working.read().lines.select("over_acct")) == {
        ("47000",): NUM_OPEN_DEALS,
        ("11111",): NUM_LINES - NUM_OPEN_DEALS,
    }


def test_saturated_key_filter_false_positives_produce_no_issues(
    history, no_changes, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_filters, "_CELLS", 1)
    working = WorkingLedger(history, str(tmp_path))
    working.take(no_changes, "first")
    subset = working.part(
        history.headers.where("invoice >= 40").select(INVOICE_KEY), "first"
    )
    assert to_multiset(audit_accounts(subset, MARCH_RUN).select("invoice")) == {
        (str(n),): 1 for n in range(40, NUM_OPEN_DEALS)
    }


def test_join_distinct_corrections_joins_only_candidate_lines_and_deduplicates(
    history, open_issues, shuffled_rows
):
    lines = history.lines.union(history.lines.where("invoice IN ('5', '500')"))
    updates = repair.corrections(open_issues)
    joined_df = repair.join_distinct_corrections(lines, updates.union(updates))
    hash_shuffle_rows = shuffled_rows()
    actual = to_multiset(joined_df)
    assert 0 < shuffled_rows() - hash_shuffle_rows < NUM_LINES / 10
    assert actual == to_multiset(repair.lookup_correction(lines, updates).distinct())


def test_merging_changes_into_ledger_subset_shuffles_lines_once(
    history, no_changes, shuffled_rows
):
    cdc_exprs = (
        "1L change_id",
        "timestamp_ntz'2024-04-02' changed_at",
        "'D' change_type",
    )
    journals = Journals(
        history.lines.where("invoice = '5'").selectExpr("*", *cdc_exprs),
        no_changes.headers,
    )
    assert (
        changes.ledger_part(
            history, journals, history.headers.select(INVOICE_KEY)
        ).lines.count()
        == NUM_LINES - 2
    )
    assert 0 < shuffled_rows() < 4.1 * NUM_LINES


@pytest.mark.parametrize("name", ["snapshot_diff", "posted_while_miscoded"])
def test_changed_invoice_audits_match_sql_with_saturated_key_filter(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(key_filters, "_CELLS", 1)
    assert_matches_sql(
        getattr(auditing, name)(spark, odd_dir),
        odd_dir,
        getattr(auditing_sql, name.upper()),
    )


def test_key_filter_scales_with_key_count_and_stays_selective(spark, monkeypatch):
    monkeypatch.setattr(key_filters, "_CELLS", 256)
    keys_df = spark.range(4000)
    filtered_rows = to_multiset(
        key_filters.prefilter_by_keys(spark.range(8000), keys_df, ["id"])
    )
    assert to_multiset(keys_df) <= filtered_rows and filtered_rows.total() < 4000 * 1.03
