"""Compare sample-based and sketch-based estimates with exact results."""

from collections import defaultdict
from dataclasses import replace
from math import sqrt

import pytest

from ledgerwright import Ledger
from ledgerwright.analytics import sampling, units
from ledgerwright.queries import insights
from ledgerwright.queries.close_sql import INVOICE, LINE_KEY_SQL, WITH_LEDGER, decoded
from tests.support.tables import to_multiset, run_sql


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = f"""{WITH_LEDGER}
    SELECT branch, coalesce(period, 'all'), count(DISTINCT (company, division, invoice)),
        count(DISTINCT (company, division, stock_no)) FILTER (stock_no <> '')
    FROM lines JOIN (SELECT *, coalesce(strftime({decoded("invoice_ymd")}, '%Y-%m'), 'undated') AS period FROM headers)
        USING ({INVOICE})
    WHERE line_type = 'T' GROUP BY branch, ROLLUP (period)"""
    expected = sorted(to_multiset(run_sql(data_dir, exact_sql)))
    actual = sorted(
        to_multiset(insights.approx_distinct_units(spark, data_dir)).elements()
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2:] for row in actual] == [
        pytest.approx(row[2:], rel=0.05, abs=2) for row in expected
    ]


def test_sketches_stay_accurate_at_high_cardinality(spark):
    keys = spark.range(400_000).selectExpr(
        "'01' company", "'01' division", "'14' branch", "string(id) invoice", "id"
    )
    lines = keys.selectExpr(
        "*", "'T' AS line_type", "string(id % 150000) AS stock_no"
    ).drop("id")
    headers = keys.selectExpr("*", "int(20240101 + id % 7 * 100) AS invoice_ymd").drop(
        "id"
    )
    totals = (
        units.estimate_from_sketches(units.sketch_trade_ins(lines, headers))
        .where("period = 'all'")
        .first()
    )
    assert (totals.invoices, totals.units) == pytest.approx(
        (400_000, 150_000), rel=0.03
    )


def test_review_sample_is_stratified_weighted_and_uniform(spark, medium_dir):
    population_sql = f"""{WITH_LEDGER}
    SELECT {LINE_KEY_SQL}, old_acct, old_cc, new_acct, new_cc FROM change_set WHERE outcome = 'apply'"""
    strata = defaultdict(list)
    sampled = defaultdict(list)
    for line in sorted(to_multiset(run_sql(medium_dir, population_sql))):
        strata[line[:3]].append(line)
    for *line, stratum_size, weight in insights.review_sample(
        spark, medium_dir
    ).collect():
        stratum = strata[tuple(line[:3])]
        assert (stratum_size, weight) == (
            len(stratum),
            len(stratum) / min(len(stratum), 10),
        )
        sampled[tuple(line[:3])].append(stratum.index(tuple(line)))

    assert all(
        len(sampled[key]) == len(set(sampled[key])) == min(len(lines), 10)
        for key, lines in strata.items()
    )
    in_first_half = [
        i < len(strata[key]) / 2
        for key, indices in sampled.items()
        if len(strata[key]) > 20
        for i in indices
    ]
    assert abs(sum(in_first_half) - len(in_first_half) / 2) <= 1.5 * sqrt(
        len(in_first_half)
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    updates = spark.range(500).selectExpr(
        *(
            "'01' company",
            "'01' division",
            "'14' branch",
            "string(id) invoice",
            "1 segment",
            "'T' line_type",
            "1 seq",
        ),
        *("'' old_acct", "'' old_cc", "'' new_acct", "'' new_cc"),
    )
    sample = to_multiset(sampling.sample_for_review(updates, 10, seed=1))
    assert sample == to_multiset(
        sampling.sample_for_review(updates.repartition(7), 10, seed=1)
    )
    assert sample != to_multiset(sampling.sample_for_review(updates, 10, seed=2))


MISCODED_PER_DIVISION_SQL = f"""{WITH_LEDGER}
SELECT company, division, count(*), coalesce(sum(miscoded), 0)::BIGINT, coalesce(sum(miscoded * miscoded), 0)::BIGINT
FROM headers LEFT JOIN (SELECT {INVOICE}, count(*) AS miscoded FROM judged WHERE wrong GROUP BY ALL) USING ({INVOICE})
GROUP BY ALL"""


def test_estimated_volume_is_within_sampling_error(spark, medium_dir):
    estimates = sorted(insights.estimate_miscoding_volume(spark, medium_dir).collect())
    expected = sorted(to_multiset(run_sql(medium_dir, MISCODED_PER_DIVISION_SQL)))
    for actual, (*division_key, num_invoices, num_miscoded, sum_of_squares) in zip(
        estimates, expected, strict=True
    ):
        assert tuple(actual[:3]) == (*division_key, num_invoices)
        assert abs(actual.sampled_invoices - num_invoices / 10) <= 4 * 0.3 * sqrt(
            num_invoices
        )
        assert abs(actual.estimate - num_miscoded) <= 4 * 3 * sqrt(sum_of_squares)


def test_sampling_all_invoices_gives_exact_volume_despite_duplicates(spark, odd_dir):
    ledger = Ledger.read(spark, odd_dir)
    ledger_with_duplicates = replace(ledger, lines=ledger.lines.union(ledger.lines))
    estimates = sampling.estimate_miscoding_volume(
        ledger_with_duplicates, one_in=1, seed=7
    ).drop("sampled_invoices")
    assert set(to_multiset(estimates)) == {
        row[:4] for row in to_multiset(run_sql(odd_dir, MISCODED_PER_DIVISION_SQL))
    }
