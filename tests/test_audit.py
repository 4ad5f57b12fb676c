from dataclasses import replace
from datetime import date

import pytest

from ledgerwright import (
    AuditRun,
    Ledger,
    apply_corrections,
    audit_accounts,
    route_issues,
)
from ledgerwright.analytics.coverage import edit_rules
from ledgerwright.operators.pairs import (
    count_pairs,
    sum_pair_counts,
    build_trade_sale_pairs,
)
from tests.support import worked_examples
from tests.support.tables import write_tables
from tests.support.worked_examples import EXAMPLES, RULES, RUN


@pytest.fixture(scope="module")
def routed(ledger, routing):
    return route_issues(audit_accounts(ledger, RUN), routing).collect()


@pytest.fixture(scope="module")
def repaired_trades(ledger):
    return (
        apply_corrections(ledger.lines, audit_accounts(ledger, RUN))
        .where("line_type = 'T'")
        .collect()
    )


@pytest.mark.parametrize("example", EXAMPLES.values(), ids=EXAMPLES)
def test_worked_example(example, routed, repaired_trades):
    issues = [issue for issue in routed if issue.invoice == example.invoice]
    assert sorted(issue.correct_over_acc for issue in issues) == example.issues
    assert all(
        (issue.email and issue.email.strip().lower()[0]) == example.owner
        for issue in issues
    )

    original_account = tuple(part and part.rstrip() for part in example.booked)
    actual_accounts = [
        (line.over_acct, line.over_cc)
        for line in repaired_trades
        if line.invoice == example.invoice
    ]
    assert actual_accounts == [example.repaired_to or original_account]


def test_issue_includes_trade_in_and_sold_line_fields(routed):
    (issue,) = (issue for issue in routed if issue.invoice == "1002")
    assert tuple(issue)[:18] == (
        *(
            "01010210021T1",
            "Released",
            "02",
            "1002",
            date(2020, 1, 15),
            1,
            "T<1002>",
            "S1002-1",
            "41010302",
        ),
        *("USED HAY & FEED", "100", "99999901", "48530302", "01", "01", "T", 1, 1),
    )


def test_lookback_window_applies_only_to_invoiced_deals(ledger):
    issues = audit_accounts(ledger, AuditRun(date(2024, 4, 16), lookback_days=0))
    assert {issue.status for issue in issues.collect()} == {"Pending", "Released"}
    with pytest.raises(ValueError, match="lookback_days"):
        AuditRun(RUN.run_date, lookback_days=-1)


def test_verdict_reports_why_trade_in_was_skipped(ledger):
    verdicts = {
        pair.invoice: pair.verdict
        for pair in build_trade_sale_pairs(ledger, RUN).collect()
    }
    assert [verdicts[str(invoice)] for invoice in range(1006, 1013)] == [
        *(
            "miscoded",
            "correct",
            "blank_account",
            "no_sold_line",
            "no_unit",
            "no_rule",
            "null_cost_centre",
        )
    ]


def test_lines_join_on_composite_key_not_concatenated_string(spark, tmp_path):
    sale = ("L", 1, "S1", "41010", "101", "", "")
    other_segment_keys = [
        ("01", "01", "01", "11", 1),
        ("01", "02", "01", "1", 11),
        ("01", "01", "01", "1", 1),
    ]
    tables = {
        "invoice_lines": [
            (
                "01",
                "01",
                "01",
                "1",
                11,
                "T",
                1,
                "T1",
                "",
                "",
                *worked_examples.MISCODED_GL_ACCOUNT,
            )
        ]
        + [(*segment_key, *sale) for segment_key in other_segment_keys],
        "invoice_headers": [
            (*segment_key[:4], "P", 0) for segment_key in other_segment_keys
        ],
        "units": [("01", division, "S1", "N", None) for division in ("01", "02")],
        "account_rules": RULES,
    }
    assert audit_accounts(
        Ledger.read(spark, write_tables(tmp_path, tables)), RUN
    ).isEmpty()


def test_audits_and_counts_large_invoice_without_materialising_all_pairs(spark, ledger):
    n_trades = 100_000
    lines_df = spark.range(2 * n_trades).selectExpr(
        *(
            "'01' AS company",
            "'01' AS division",
            "'01' AS branch",
            "'1007' AS invoice",
            "1 AS segment",
        ),
        *(
            "if(id % 2 = 0, 'T', 'L') AS line_type",
            "int(id DIV 2) AS seq",
            "'S1007-1' AS stock_no",
        ),
        *(
            "'41010' AS sale_acct",
            "'101' AS sale_cc",
            "if(id = 0, '99999', '47110') AS over_acct",
            "'101' AS over_cc",
        ),
    )
    skewed_ledger = replace(ledger, lines=lines_df)
    assert audit_accounts(skewed_ledger, RUN).count() == n_trades
    assert tuple(sum_pair_counts(count_pairs(skewed_ledger)).first()) == (
        n_trades * n_trades,
        n_trades,
    )


def test_edit_rules_rejects_duplicate_rule_ids(ledger):
    with pytest.raises(ValueError, match="repeated rule_id: 9N"):
        edit_rules(
            ledger.rules, [("9N", "NEW OTHER", "479009"), ("9N", "AGAIN", "479008")]
        )
