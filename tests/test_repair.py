import pytest

from ledgerwright import Ledger
from ledgerwright.operators.joins import will_be_broadcast
from ledgerwright.operators.repair import repair_until_stable, apply_account_updates
from ledgerwright.plans.repairs import (
    RepairRefusedError,
    export_change_set,
    repair_ledger,
    roll_back_rules,
)
from ledgerwright.sources.conform import rtrim_columns
from ledgerwright.sources.extracts import read_table
from tests.support import worked_examples
from tests.support.tables import to_multiset, write_tables
from tests.support.worked_examples import EXAMPLES, RULES, RUN


def build_example_ledger(spark, data_dir, *names):
    return Ledger.read(
        spark,
        write_tables(
            data_dir, worked_examples.build([EXAMPLES[name] for name in names])
        ),
    )


def test_strict_repair_rejects_multiple_issues_even_without_conflict(ledger, outputs):
    with pytest.raises(RepairRefusedError) as exc_info:
        repair_ledger(ledger, RUN, outputs, strict=True)
    assert set(
        to_multiset(exc_info.value.blocking.select("invoice", "issues", "accounts"))
    ) == {("1017", 2, 1), ("1018", 2, 2)}
    assert outputs.issues.exists()
    assert not outputs.lines.exists()


def test_strict_repair_allows_duplicate_records(spark, tmp_path, outputs):
    lines_df = repair_ledger(
        build_example_ledger(spark, tmp_path, "old but open"), RUN, outputs, strict=True
    )
    assert to_multiset(lines_df.select("line_type", "over_acct")) == {
        ("T", "48530"): 1,
        ("L", ""): 1,
    }


def test_updates_and_conflicts_are_written_to_separate_tables(ledger, outputs):
    export_change_set(ledger, RUN, outputs)
    expected_updates = {
        (example.invoice, *example.repaired_to)
        for example in EXAMPLES.values()
        if example.repaired_to
    }
    assert (
        set(to_multiset(outputs.updates.read().select("invoice", "new_acct", "new_cc")))
        == expected_updates
    )
    assert to_multiset(outputs.conflicts.read().select("invoice", "new_acct")) == {
        ("1018", None): 1
    }


def test_rolling_back_all_rules_restores_original_lines(ledger, outputs):
    repair_ledger(ledger, RUN, outputs)
    restored_df = roll_back_rules(ledger, ["3U"], outputs, "first").where("restored")
    accounts_df = restored_df.select("invoice", "over_acct", "over_cc")
    assert set(to_multiset(accounts_df)) == {
        ("1002", "99999", "901"),
        ("1014", "471", "1"),
    }

    roll_back_rules(ledger, [rule[0] for rule in RULES], outputs, "second")
    assert to_multiset(outputs.lines.read()) == to_multiset(
        rtrim_columns(ledger.lines).distinct()
    )


@pytest.mark.parametrize(
    ("names", "expected"),
    [
        (["issues that conflict"], {("blocked", 1, 0)}),
        (["issues that agree"], {("settled", 2, 1)}),
        (["flips on every run"], {("flipping", 2, 2)}),
        (
            ["issues that agree", "flips on every run"],
            {("settled", 3, 1), ("flipping", 3, 3)},
        ),
    ],
)
def test_iterative_repair_stops_at_first_repeated_state(
    spark, tmp_path, names, expected
):
    outcomes_df = repair_until_stable(build_example_ledger(spark, tmp_path, *names))
    assert (
        set(to_multiset(outcomes_df.select("outcome", "rounds", "repairs"))) == expected
    )


def test_account_updates_match_with_and_without_broadcast(spark, ledger):
    def make_updates(num_rows):
        key_exprs = (
            "'01' company",
            "'01' division",
            "'02' branch",
            "'1002' invoice",
            "1 segment",
            "'T' line_type",
        )
        return spark.range(num_rows).selectExpr(
            *key_exprs, "int(id) seq", "'11111' new_acct", "'' new_cc"
        )

    small_df = make_updates(2)
    large_df = make_updates(200_000)
    assert will_be_broadcast(small_df) and not will_be_broadcast(large_df)
    assert (
        to_multiset(apply_account_updates(ledger.lines, large_df))
        == to_multiset(apply_account_updates(ledger.lines, small_df))
        != to_multiset(rtrim_columns(ledger.lines))
    )
