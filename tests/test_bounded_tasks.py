"""Steps that buffer a task's rows in memory limit task size, even when the session is configured for large tasks."""

import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import expr

from ledgerwright import Ledger
from ledgerwright.operators import key_filters
from ledgerwright.operators.pairs import count_pairs
from ledgerwright.queries import auditing, decoding, learning, steps
from ledgerwright.sources import task_sizes
from ledgerwright.sources.extracts import table_path
from ledgerwright.streaming.alerts import build_posting_alerts
from ledgerwright.streaming.feeds import read_feed
from tests.support.tables import to_multiset

NUM_DEALS = 12_000
NUM_OPEN_DEALS = 100
SMALL_TASK_MAX_ROWS = NUM_DEALS / 2
LARGE_TASK_CONF = {
    task_sizes.SPLIT_SETTING: "1g",
    task_sizes.PARTITION_SETTING: "1g",
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def deals_dir(spark, tmp_path_factory):
    """Synthetic deals with one sold line and one miscoded trade-in. The first few are open; every tenth has no rule."""
    data_dir = str(tmp_path_factory.mktemp("deals"))
    ids_df = spark.range(NUM_DEALS, numPartitions=8)
    scope_exprs = ("'01' company", "'01' division")
    invoice_exprs = (*scope_exprs, "'02' branch", "string(id) invoice")
    cdc_exprs = (
        "id change_id",
        "timestamp_ntz'2024-04-02' changed_at",
        "timestamp_ntz'2024-04-02' captured_at",
    )
    tables = {
        "invoice_lines": ids_df.selectExpr(
            "id", "explode(array('L', 'T')) line_type"
        ).selectExpr(
            *(
                *invoice_exprs,
                "1 segment",
                "line_type",
                "1 seq",
                "concat(line_type, id) stock_no",
            ),
            *(
                "'41010' sale_acct",
                "if(id % 10 = 0, '902', '102') sale_cc",
                "'11111' over_acct",
                "'111' over_cc",
            ),
        ),
        "invoice_headers": ids_df.selectExpr(
            *invoice_exprs,
            f"if(id < {NUM_OPEN_DEALS}, 'P', 'I') status_code",
            "20200101 invoice_ymd",
        ),
        "units": ids_df.selectExpr(
            *scope_exprs, "concat('L', id) stock_no", "'N' unit_type", "'7' salesperson"
        ),
        "account_rules": spark.sql(
            "SELECT '1N' rule_id, 'NEW' sold_type, '470001' acct_prefix"
        ),
        "header_changes": spark.range(NUM_OPEN_DEALS, numPartitions=1).selectExpr(
            *cdc_exprs,
            "'U' change_type",
            "'CLERK' changed_by",
            *invoice_exprs,
            "'I' status_code",
            "20240402 invoice_ymd",
        ),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(data_dir, name))
    return data_dir


@pytest.fixture
def session(spark, monkeypatch):
    """A session configured for large tasks, with size thresholds lowered so the test data counts as a large ledger."""
    monkeypatch.setattr(key_filters, "MIN_FILTERED_BYTES", 0)
    monkeypatch.setattr(task_sizes, "SPLIT_BYTES", 16 * 1024)
    monkeypatch.setattr(task_sizes, "PARTITION_BYTES", 16 * 1024)
    isolated_session = spark.newSession()
    for name, value in LARGE_TASK_CONF.items():
        isolated_session.conf.set(name, value)
    return isolated_session


@pytest.fixture
def rows_per_task(spark, deals_dir, request):
    """Yield a function returning the highest average shuffle records read or written per task in the test's stages."""
    sc = spark.sparkContext
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()

    def get_peak_rows_per_task():
        jvm_sc.listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(request.node.name))
        stage_ids = {
            stage_id
            for job in jobs
            for stage_id in job.stageIds
            if tracker.getStageInfo(stage_id)
        }
        stages = map(jvm_sc.statusStore().lastStageAttempt, stage_ids)
        return max(
            max(stage.shuffleReadRecords(), stage.shuffleWriteRecords())
            / stage.numTasks()
            for stage in stages
        )

    sc.setLocalProperty("spark.jobGroup.id", request.node.name)
    yield get_peak_rows_per_task
    sc.setLocalProperty("spark.jobGroup.id", None)


def get_task_size_settings(session):
    conf_keys = (
        task_sizes.SPLIT_SETTING,
        task_sizes.PARTITION_SETTING,
        task_sizes.PARTITIONS_SETTING,
    )
    return [session.conf.get(key, None) for key in conf_keys]


def test_bounded_tasks_restores_session_settings_after_failure(session, deals_dir):
    lines = session.read.parquet(table_path(deals_dir, "invoice_lines"))
    with pytest.raises(ZeroDivisionError), task_sizes.bounded_tasks(lines):
        assert get_task_size_settings(session)[:2] == ["16384", "16384"]
        raise ZeroDivisionError
    assert get_task_size_settings(session) == ["1g", "1g", None]


def test_bounded_tasks_keeps_limits_until_last_overlapping_context_exits(
    session, deals_dir
):
    units, lines = (
        session.read.parquet(table_path(deals_dir, name))
        for name in ("units", "invoice_lines")
    )
    first_context = task_sizes.bounded_tasks(units)
    first_context.__enter__()
    with task_sizes.bounded_tasks(lines):
        bounded_settings = get_task_size_settings(session)
        first_context.__exit__(None, None, None)
        assert get_task_size_settings(session) == bounded_settings
    assert get_task_size_settings(session) == ["1g", "1g", None]


def test_bounded_tasks_is_noop_when_table_size_is_unknown(session):
    with task_sizes.bounded_tasks(
        session.createDataFrame(session.sparkContext.emptyRDD(), "invoice string")
    ):
        assert get_task_size_settings(session) == ["1g", "1g", None]


def test_lookup_correction_limits_task_size(session, deals_dir, rows_per_task):
    result = steps.lookup_correction(session, deals_dir)
    assert to_multiset(result.select("new_acct")) == {
        ("47000",): 90,
        (None,): NUM_DEALS - 90,
    }
    assert rows_per_task() < SMALL_TASK_MAX_ROWS


def test_posting_alerts_limit_task_size(session, deals_dir, tmp_path, rows_per_task):
    feed = read_feed(session, deals_dir, "header_changes")
    ledger = Ledger.read(session, deals_dir)
    assert to_multiset(
        build_posting_alerts(feed, ledger, str(tmp_path))
        .catch_up()
        .select("postings", "mismatches")
    ) == {(1, 1): 90}
    assert rows_per_task() < SMALL_TASK_MAX_ROWS


@pytest.mark.parametrize(
    "chosen",
    [{}, {task_sizes.SKEW_SETTING: "1g", task_sizes.SKEW_FACTOR_SETTING: "100"}],
)
def test_hot_stock_number_exceeding_partition_size_triggers_skew_join(
    session, deals_dir, capsys, chosen
):
    for name, value in chosen.items():
        session.conf.set(name, value)
    ledger = Ledger.read(session, deals_dir)
    skewed_lines = ledger.lines.withColumn(
        "stock_no", expr("if(invoice % 3 = 0, 'L0', stock_no)")
    )
    with task_sizes.bounded_tasks(skewed_lines):
        pair_counts = count_pairs(replace(ledger, lines=skewed_lines))
        assert pair_counts.toArrow().num_rows == NUM_DEALS * 9 // 10
        pair_counts.explain()
    assert re.search(r"Join\(skew=true\).*stock_no", capsys.readouterr().out)


def test_miscoding_risk_model_limits_task_size(session, deals_dir, rows_per_task):
    risk_scores = learning.miscoding_risk_model(session, deals_dir)
    assert to_multiset(risk_scores.selectExpr("miscoded", "risk > 0.5")) == {
        (True, True): 90
    }
    assert rows_per_task() < SMALL_TASK_MAX_ROWS


def test_suggest_accounts_limits_task_size(session, deals_dir, rows_per_task):
    suggestions = learning.suggest_accounts(session, deals_dir)
    assert to_multiset(suggestions.select("verdict", "suggested_prefix")) == {
        ("no_rule", "111111"): 10
    }
    assert rows_per_task() < SMALL_TASK_MAX_ROWS


def test_rule_usage_limits_task_size(session, deals_dir, rows_per_task):
    usage = auditing.rule_usage(session, deals_dir).select("rule_key", "units", "state")
    assert to_multiset(usage) == {
        ("1N", NUM_DEALS * 9 // 10, "used"): 1,
        ("9N", NUM_DEALS // 10, "no_rule"): 1,
    }
    assert rows_per_task() < SMALL_TASK_MAX_ROWS


def test_compose_account_limits_task_size(session, deals_dir, rows_per_task):
    assert to_multiset(
        decoding.compose_account(session, deals_dir).select("over_acc")
    ) == {("11111111",): 2 * NUM_DEALS}
    assert rows_per_task() < SMALL_TASK_MAX_ROWS


def test_composite_key_limits_task_size(session, deals_dir, rows_per_task):
    key_counts = to_multiset(
        decoding.composite_key(session, deals_dir).select("joined_key")
    )
    assert key_counts == {
        (f"010102{invoice}1{line_type}1",): 1
        for invoice in range(NUM_DEALS)
        for line_type in "LT"
    }
    assert rows_per_task() < SMALL_TASK_MAX_ROWS


@pytest.mark.parametrize(
    "threshold", ["256k", "-1"], ids=["hashes are broadcast", "hashes are filtered"]
)
def test_composite_key_deduplicates_lines_and_limits_task_size(
    session, deals_dir, tmp_path, rows_per_task, threshold
):
    lines = session.read.parquet(table_path(deals_dir, "invoice_lines"))
    writer = lines.union(lines).write.options(
        compression="none", maxRecordsPerFile=2000
    )
    writer.parquet(table_path(str(tmp_path), "invoice_lines"))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)

    key_counts = to_multiset(
        decoding.composite_key(session, str(tmp_path)).select("joined_key")
    )
    assert key_counts == {
        (f"010102{invoice}1{line_type}1",): 1
        for invoice in range(NUM_DEALS)
        for line_type in "LT"
    }
    assert rows_per_task() < SMALL_TASK_MAX_ROWS
