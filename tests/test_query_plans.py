"""Check the physical plan properties that jobs need in order to scale on a large cluster."""

import re
from collections import Counter
from dataclasses import replace
from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import explode, expr, lit, sequence, struct

from ledgerwright import Journals, Ledger, audit_accounts
from ledgerwright.analytics.sampling import sample_for_review
from ledgerwright.operators.joins import broadcast_if_small, join_summary
from ledgerwright.operators.pairs import count_pairs, resolve_sold_line_accounts
from ledgerwright.operators.repair import corrections
from ledgerwright.plans import working
from ledgerwright.plans.snapshots import invoices_to_audit
from ledgerwright.queries import auditing, insights, loading, reporting, steps
from ledgerwright.schemas import SEGMENT_KEY
from ledgerwright.sources.tables import StoredTable
from ledgerwright.sources.workspace import materialize
from ledgerwright.streaming.alerts import miscoding_windows
from ledgerwright.streaming.feeds import read_feed
from tests.support.tables import session_settings, write_rows
from tests.support.worked_examples import RUN, make_trade_change

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SKEW_JOIN_CONF = NO_AUTO_BROADCAST_CONF | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def test_audit_scans_use_predicate_pushdown_and_column_pruning(ledger, plan_of):
    scans = re.findall(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan_of(audit_accounts(ledger, RUN))
    )
    ((_, sales_schema),) = (scan for scan in scans if "EqualTo(line_type,L)" in scan[0])
    ((_, trades_schema),) = (
        scan for scan in scans if "EqualTo(line_type,T)" in scan[0]
    )
    assert "over_acct" not in sales_schema and "sale_acct" not in trades_schema
    assert any(
        "GreaterThanOrEqual(invoice_ymd,20240301)" in filters for filters, _ in scans
    )
    assert len(set(scans)) == 5


def test_only_lookups_are_broadcast_regardless_of_statistics(spark, small_dir, plan_of):
    with session_settings(spark, NO_AUTO_BROADCAST_CONF):
        plan = plan_of(reporting.route_issues(spark, small_dir))
    broadcast_tables = re.findall(
        r"BroadcastExchange(?:(?!Exchange).)*?/(\w+)\.parquet", plan, re.DOTALL
    )
    assert sorted(broadcast_tables) == ["account_rules", "route_overrides", "routes"]
    assert plan.count("BroadcastExchange") == 3


@pytest.mark.parametrize(
    "query", [auditing.trade_sale_pairs, insights.miscoding_rollup]
)
def test_duplicates_are_aggregated_before_first_shuffle(
    spark, small_dir, plan_of, query
):
    with session_settings(spark, NO_AUTO_BROADCAST_CONF):
        plan = plan_of(query(spark, small_dir))
    scan_stages = re.findall(r" Exchange (?:(?!Exchange).)*?FileScan", plan, re.DOTALL)
    assert len(scan_stages) >= 4 and all(
        "HashAggregate" in stage for stage in scan_stages
    )


def test_audit_shuffles_history_once_and_joins_headers_twice(spark, small_dir, plan_of):
    with session_settings(spark, NO_AUTO_BROADCAST_CONF):
        plan = plan_of(auditing.audit_accounts(spark, small_dir))
    header_join_inputs = re.findall(
        r"Join \[[^]]*invoice#\d+\](.*?)FileScan.*?(\w+)\.parquet", plan, re.DOTALL
    )
    assert [
        (subplan.count("Exchange"), table) for subplan, table in header_join_inputs
    ] == [(1, "invoice_lines")] * 2
    assert plan.count(" Exchange ") <= 13


def test_heavily_duplicated_lines_use_skew_join_and_count_once(
    spark, medium_dir, plan_of
):
    ledger = Ledger.read(spark, medium_dir)
    issues = audit_accounts(ledger, RUN).collect()
    segment_df = ledger.lines.where(
        struct(*SEGMENT_KEY) == struct(*(lit(issues[0][name]) for name in SEGMENT_KEY))
    )
    duplicates_df = segment_df.withColumn(
        "copy", explode(sequence(lit(1), lit(200_000)))
    ).drop("copy")
    with session_settings(spark, SKEW_JOIN_CONF):
        result_df = audit_accounts(
            replace(ledger, lines=ledger.lines.union(duplicates_df).repartition(8)), RUN
        )
        assert Counter(result_df.collect()) == Counter(issues)
        assert (
            len(
                re.findall(
                    r"Join\(skew=true\) \[[^]]*invoice#\d+\]", plan_of(result_df)
                )
            )
            == 2
        )


def test_digests_avoid_shuffle_joins_and_summary_avoids_windows(
    spark, small_dir, plan_of
):
    with session_settings(spark, NO_AUTO_BROADCAST_CONF):
        digests_plan = plan_of(reporting.recipient_digests(spark, small_dir))
        summary_plan = plan_of(steps.run_summary(spark, small_dir))
    assert not re.search("SortMergeJoin|ShuffledHashJoin", digests_plan)
    render_stage, _ = digests_plan.split("Exchange hashpartitioning")
    assert "listagg" in render_stage and "Join" not in render_stage
    assert "Window" not in summary_plan


def test_batch_scans_small_fraction_of_working_ledger(
    spark, medium_dir, tmp_path, monkeypatch
):
    def count_scanned_rows(df):
        df.collect()
        scans = df._jdf.queryExecution().executedPlan().collectLeaves()
        return sum(
            scans.apply(index).metrics().apply("numOutputRows").value()
            for index in range(scans.size())
        )

    extract = Ledger.read(spark, medium_dir)
    journals = Journals.read(spark, medium_dir)
    total_rows = sum(
        df.count()
        for df in (
            extract.lines,
            extract.headers,
            extract.units,
            *vars(journals).values(),
        )
    )
    ledger = working.WorkingLedger(extract, str(tmp_path))
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1000"}):
        ledger.take(journals, "april")

    monkeypatch.setattr(
        working, "materialize", materialize_spy := Mock(wraps=materialize)
    )
    single_invoice_df = invoices_to_audit(
        journals.lines.where("line_type = 'L' AND change_type = 'I'").limit(1)
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        ledger_subset = ledger.part(single_invoice_df, "april")
        scanned_dfs = [
            ledger_subset.units,
            *(call.args[0] for call in materialize_spy.call_args_list),
        ]
        assert (
            not ledger_subset.lines.isEmpty()
            and sum(map(count_scanned_rows, scanned_dfs)) < 0.08 * total_rows
        )


def test_stream_uses_skew_join_for_hot_segment(
    spark, ledger, tmp_path, plan_of, monkeypatch
):
    for file_index in range(8):
        edits = [
            make_trade_change(
                8 * n + file_index, datetime(2024, 4, 1 + n % 28), "1001", str(n)
            )
            for n in range(3000)
        ]
        write_rows(
            tmp_path / "line_changes.parquet" / f"{file_index}.parquet",
            "line_changes",
            edits,
        )
    plans = []

    def capture_upsert_plan(table, rows, tag):
        rows.collect()
        plans.append(plan_of(rows))

    monkeypatch.setattr(StoredTable, "upsert", capture_upsert_plan)
    with session_settings(spark, SKEW_JOIN_CONF):
        miscoding_windows(
            read_feed(spark, str(tmp_path), "line_changes"),
            ledger,
            RUN,
            f"{tmp_path}/job",
        ).catch_up()
    assert re.search(r"Join\(skew=true\).*segment", plans[0])


def test_lookup_over_size_limit_is_not_broadcast(spark, ledger, plan_of):
    with session_settings(spark, NO_AUTO_BROADCAST_CONF):
        joined_df = ledger.lines.join(
            broadcast_if_small(ledger.units, limit_bytes=10), "stock_no"
        )
        assert "Broadcast" not in plan_of(joined_df)


@pytest.mark.parametrize(
    "build",
    [
        lambda ledger: audit_accounts(ledger, RUN),
        lambda ledger: count_pairs(ledger, judged_only=False),
        lambda ledger: resolve_sold_line_accounts(
            ledger.lines, ledger.units, ledger.rules
        ),
    ],
    ids=["audit", "pair counts", "sold lines"],
)
def test_placeholder_stock_number_uses_skew_join(spark, medium_dir, plan_of, build):
    ledger = Ledger.read(spark, medium_dir)
    skewed_stock_no = expr("if(hash(invoice) % 3 = 0, stock_no, 'NONSERIAL')")
    skewed_ledger = replace(
        ledger,
        lines=ledger.lines.withColumn("stock_no", skewed_stock_no).repartition(8),
    )
    with session_settings(spark, SKEW_JOIN_CONF):
        result_df = build(skewed_ledger)
        result_df.collect()
        assert re.search(r"Join\(skew=true\).*stock_no", plan_of(result_df))


def test_join_summary_uses_skew_join_for_hot_key(spark, plan_of):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id, 0) AS family", "xxhash64(id) AS unit"
    )
    with session_settings(spark, SKEW_JOIN_CONF):
        joined_df = join_summary(df, df.groupBy("family").count(), ["family"])
        assert len(joined_df.collect()) == 60_000
        assert "Join(skew=true)" in plan_of(joined_df)


def test_sample_applies_group_limit_before_shuffle(ledger, plan_of):
    sample_df = sample_for_review(
        corrections(audit_accounts(ledger, RUN)), per_branch=10, seed=7
    )
    assert re.search(r"WindowGroupLimit.*Partial", plan_of(sample_df))


@pytest.mark.parametrize(
    "query",
    [
        auditing.lookback_sensitivity,
        reporting.profile_digests,
        reporting.recipient_digests,
        loading.line_account_history,
        insights.miscoding_patterns,
        insights.trade_in_resales,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, examples_dir, plan_of, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python", plan_of(query(spark, examples_dir))
    )
