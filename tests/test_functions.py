import html
import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col, explode, from_json, lit

from ledgerwright.functions import accounts, dates, messages, statuses, text
from tests.support.tables import session_settings


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on a list of values of the given SQL type."""

    def evaluate(column_fn, values, data_type="string"):
        df = spark.range(1).select(
            explode(from_json(lit(json.dumps(values)), f"array<{data_type}>")).alias(
                "value"
            )
        )
        return [row[0] for row in df.select(column_fn("value")).collect()]

    return evaluate


def test_ymd_to_date_parses_only_valid_calendar_dates(apply):
    def parse_expected_date(ymd):
        try:
            return (
                date(ymd // 10000, ymd // 100 % 100, ymd % 100)
                if ymd >= 10_000_000
                else None
            )
        except (TypeError, ValueError):
            return None

    grid = [
        year * 10000 + month_day
        for year in (1900, 2000, 2023, 2024)
        for month_day in range(1400)
    ]
    values = [
        *grid,
        None,
        0,
        -20240301,
        240315,
        9991231,
        10000101,
        99991231,
        99999999,
        20249999,
        2**31 - 1,
        -(2**31),
    ]
    assert apply(dates.ymd_to_date, values, "int") == list(
        map(parse_expected_date, values)
    )


def test_cutoff_counts_calendar_days(apply):
    cutoffs = apply(
        lambda days: dates.lookback_cutoff(lit(date(2024, 3, 31)), days),
        [0, 30, 31, 365],
        "int",
    )
    assert cutoffs == [20240331, 20240301, 20240229, 20230401]


def test_ntz_timestamps_ignore_dst_in_session_time_zone(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 7)
    timestamp = dates.timestamp_ntz_literal(dst_gap_time)
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Toronto"}):
        round_tripped = dates.utc_to_ntz(dates.ntz_to_utc(timestamp))
        elapsed = dates.seconds_between(
            timestamp, dates.timestamp_ntz_literal(datetime(2024, 3, 10, 4, 30))
        )
        assert tuple(spark.range(1).select(round_tripped, elapsed).first()) == (
            dst_gap_time,
            7199,
        )


def test_compose_and_split_account_round_trip(apply):
    parts = [["47110", "114"], ["471", "1"], ["4711", ""], [" 4", " 1"], ["", "114"]]

    def round_trip(col_name):
        return array(
            *accounts.split_account(
                accounts.compose_account(col(col_name)[0], col(col_name)[1])
            )
        )

    assert apply(round_trip, parts, "array<string>") == parts


def test_composite_key_and_compose_account_propagate_nulls(apply):
    assert apply(lambda part: accounts.composite_key([lit(1), part]), ["1", None]) == [
        "11",
        None,
    ]
    assert apply(
        lambda part: accounts.compose_account(lit("471"), part), ["1", None]
    ) == ["471  1", None]


def test_expected_account_appends_available_branch_digits(apply):
    actual = apply(
        lambda sale_cc: accounts.expected_account(lit("471101"), sale_cc),
        ["107", "10", "1", None],
    )
    assert actual == ["47110107", "4711010", "471101", None]


def test_well_formed_account_requires_exactly_eight_ascii_digits(apply):
    candidates = ["47110107", "4711010", "47110107\n", "4711 107", "٤٧١١٠١٠٧", None]
    assert apply(accounts.is_well_formed, candidates) == [
        True,
        False,
        False,
        False,
        False,
        False,
    ]


def test_status_codes_are_case_sensitive(apply):
    assert (
        apply(statuses.decode_status, [*"PRIpX ", None])
        == ["Pending", "Released", "Invoiced"] + [None] * 4
    )


def test_status_rank_counts_from_end_of_list(apply):
    status_order = lit(["Invoiced", None, "On_Hold", "invoiced", "Pending"])
    labels = [" INVOICED ", "on-hold", "pending", "Void", None]
    assert apply(lambda status: statuses.status_rank(status, status_order), labels) == [
        4,
        3,
        1,
        0,
        0,
    ]


def test_normalize_status_replaces_double_spaces_in_single_pass(apply):
    assert apply(text.normalize_status, [" On_Hold ", "a   b", None]) == [
        "on-hold",
        "a  b",
        "",
    ]


def test_clean_email_lowercases_and_trims_whitespace(apply):
    raw_emails = [
        "\t A@Example.COM\n",
        "\u00a0É@example.com\u3000",
        "nobody",
        " ",
        None,
    ]
    assert apply(text.clean_email, raw_emails) == [
        "a@example.com",
        "é@example.com",
        None,
        None,
        None,
    ]


def test_clean_name_uses_fallback_for_blank_names(apply):
    names = [" Desk  A\t", "\u00a0", None]
    assert apply(lambda name: text.clean_name(name, lit("?")), names) == [
        "Desk  A",
        "?",
        "?",
    ]


def test_clean_address_list_preserves_order_case_and_duplicates(apply):
    address_lists = [
        [" X@example.com ", "", None, " ", "a@example.com", "a@example.com"],
        None,
    ]
    cleaned = apply(text.clean_address_list, address_lists, "array<string>")
    assert cleaned == [["X@example.com", "a@example.com", "a@example.com"], []]


def test_message_json_omits_cc_recipients_when_empty(apply):
    def build_payload(cc):
        return messages.message_json(
            lit("to@example.com"), cc, lit('100% "é"'), lit("<p>\n</p>")
        )

    with_cc, without_cc = map(
        json.loads, apply(build_payload, [["cc@example.com"], []], "array<string>")
    )
    assert with_cc["message"].pop("ccRecipients") == [
        {"emailAddress": {"address": "cc@example.com"}}
    ]
    assert with_cc == without_cc
    assert without_cc == {
        "saveToSentItems": True,
        "message": {
            "subject": '100% "é"',
            "body": {"contentType": "HTML", "content": "<p>\n</p>"},
            "toRecipients": [{"emailAddress": {"address": "to@example.com"}}],
        },
    }
