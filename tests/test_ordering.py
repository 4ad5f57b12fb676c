from itertools import accumulate, groupby
from math import ceil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, spark_partition_id

from ledgerwright.operators.ordering import (
    OrderedGroups,
    has_hot_group,
    histogram_quantiles,
)
from ledgerwright.queries import (
    insights,
    insights_sql,
    loading,
    loading_sql,
    reporting,
    reporting_sql,
)
from tests.support.tables import assert_matches_sql, to_multiset, session_settings


@pytest.fixture(params=["plain", "sliced"])
def way(request):
    if request.param == "sliced":
        request.getfixturevalue("forced_slicing")
    return request.param


@pytest.fixture
def rows(spark):
    """Skewed data with a third of the rows in one group and a ``mark`` column that is null for entire slices."""
    return spark.range(900).selectExpr(
        "if(id % 3 = 0, 0, id % 40) AS grp",
        "id * 7 % 900 AS turn",
        "if(id % 89 = 0, id, NULL) AS mark",
    )


def test_window_operations_match_python_reference(rows, way):
    expected = {}
    for _, group_rows in groupby(
        sorted(rows.collect(), key=lambda row: (row.grp, -row.turn)),
        lambda row: row.grp,
    ):
        group_rows = list(group_rows)
        for index, (row, running_sum) in enumerate(
            zip(group_rows, accumulate(r.turn for r in group_rows))
        ):
            preceding = [r.mark for r in group_rows[:index] if r.mark is not None] or [
                None
            ]
            following = [
                r.mark for r in group_rows[index + 1 :] if r.mark is not None
            ] or [None]
            expected[(*row, index + 1, running_sum, preceding[-1], following[0])] = 1

    ordered = OrderedGroups.of(rows, ["grp"], [desc("turn")])
    assert ordered.is_sliced == (way == "sliced")
    result = (
        ordered.with_position("a")
        .with_running_sum("b", "turn")
        .with_previous("c", "mark")
        .with_next("d", "mark")
    )
    assert to_multiset(result.rows.select(*rows.columns, *"abcd")) == expected


def test_filtered_rows_are_numbered_without_gaps(rows, way):
    numbered_df = (
        OrderedGroups.of(rows, ["grp"], ["turn"])
        .where("mark IS NOT NULL")
        .with_position("position")
        .rows
    )
    assert [
        row.position for row in numbered_df.where("grp = 0").orderBy("turn").collect()
    ] == [1, 2, 3, 4]


def test_histogram_quantiles_use_nearest_rank(spark, way):
    histogram_df = spark.range(1, 60).selectExpr(
        "'all' AS grp", "id * id AS value", "id % 4 + 1 AS weight"
    )
    values = sorted(
        row.value for row in histogram_df.collect() for _ in range(row.weight)
    )
    actual = histogram_quantiles(
        histogram_df, ["grp"], {"median": 50, "high": 90, "top": 100}
    ).first()
    assert tuple(actual) == (
        "all",
        len(values),
        *(values[ceil(len(values) * decile / 10) - 1] for decile in (5, 9, 10)),
    )


@pytest.mark.parametrize(
    ("size", "group", "is_hot"),
    [
        (300_000, "if(id % 3 = 0, 0, id)", True),
        (300_000, "id % 1000", False),
        (3000, "0", False),
        (0, "0", False),
    ],
)
def test_hot_group_must_be_both_large_and_skewed(spark, size, group, is_hot):
    assert (
        has_hot_group(spark.range(size).selectExpr(f"{group} AS grp"), ["grp"])
        == is_hot
    )


def test_hot_group_is_split_across_partitions(spark):
    skewed_df = spark.range(240_000).selectExpr("if(id % 10 = 0, id, -1) AS grp", "id")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = (
            OrderedGroups.of(skewed_df, ["grp"], ["id"]).with_position("position").rows
        )
        stats_df = numbered_df.groupBy(spark_partition_id()).agg(
            expr("count(*) size"), expr("max(position) last")
        )
        max_partition_rows, last_position = stats_df.agg(
            F.max("size"), F.max("last")
        ).first()
    assert last_position == 216_000
    assert max_partition_rows < last_position / 2


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (reporting.profile_digests, reporting_sql.PROFILE_DIGESTS),
        (loading.line_account_history, loading_sql.LINE_ACCOUNT_HISTORY),
        (loading.reverted_edits, loading_sql.REVERTED_EDITS),
        (insights.trade_in_resales, insights_sql.TRADE_IN_RESALES),
        (insights.repeated_trade_ins, insights_sql.REPEATED_TRADE_INS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_queries_match_sql_with_forced_slicing(
    spark, odd_dir, forced_slicing, query, statement
):
    assert_matches_sql(query(spark, odd_dir), odd_dir, statement)
