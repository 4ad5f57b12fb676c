"""Generate a small random ledger with many edge cases. All names, addresses and malformed records are synthetic.

Only the source system's guarantees hold: keys are never null, and rows with the same key are exact duplicates.
"""

from datetime import datetime, timedelta
from itertools import product
from random import Random

BRANCH_KEYS = [
    ("01", "01", "14"),
    ("01", "01", "2 "),
    ("01", "02", "14"),
    ("0 ", "10", "11"),
    ("01", "01", "1 "),
]
INVOICE_NUMBERS = [
    "1",
    "11",
    "111",
    "2",
    "9",
    "10",
    "41",
    "7 ",
    "3",
    "30",
    "5",
    "55",
    "6",
    "8",
]
STOCK_NUMBERS = (
    ["NONSERIAL"] * 6
    + ["", None, " S1", "A&B<\"'>", "Été", "🚜", "ｚ", "s1"]
    + [f"S{n}" for n in range(60)]
)
SALE_COST_CENTRES = [
    "114",
    "114",
    "102",
    "314",
    "314",
    "414",
    "914",
    "1",
    "1 4",
    " 14",
    "",
    None,
]
GL_ACCOUNTS = [("47110", "114")] * 3 + [
    ("48510", "114"),
    ("48530", "314"),
    ("48510", "314"),
    ("47900", "914"),
]
EDGE_CASE_GL_ACCOUNTS = [
    ("47110", "1"),
    ("4711", "114"),
    ("47110", ""),
    ("471", ""),
    ("", "114"),
    (None, None),
    ("47110", None),
]
STATUSES = ["P", "P", "R", "R", "I", "I", "I", "I", "X", "p", " ", None]
DATES = [
    20240301,
    20240229,
    20240310,
    20240311,
    20240330,
    20240331,
    20240415,
    20231231,
    20240101,
    20230401,
]
EDGE_CASE_DATES = [
    0,
    None,
    20240230,
    20240332,
    20241301,
    240315,
    99999999,
    -20240301,
    2147483647,
    10000101,
    99991231,
]
UNIT_TYPES = [*"NNNNUUUURn ", None]
SALESPEOPLE = ["QX ", "ZQ ", "14 ", "998", "   ", None]
EDGE_CASE_FIELDS = ["", " ", "1\n", "٣", "-1", "007 ", "1234567890", "a|b", "ABCD"]

RULES = [
    ("1N", "NEW <TILLAGE>", "471101"),
    ("1U", "USED", "485101"),
    ("3U", "USED", "485303"),
    ("3N", "NEW HAY & FEED  ", "471101"),
    ("4N", "USED", "485303"),
    ("8U", "NEVER SOLD", "487708"),
]
ROUTES = [
    ("14", "Ridge", " Ridge.Desk@Example.COM\t"),
    ("2", "\u00a0Ridge Desk Annex Number Two 🌲\u2003", "ridge.desk@example.com\u00a0"),
    ("11 ", None, "ÉQUIPE@example.com  "),
    ("QX", "Nobody", "no-at-sign"),
    ("ZQ", "Hay & <Feed>", "hay@example.com"),
    (
        "77",
        "Unused, and with by far the longest name of them all",
        "ridge.desk@example.com",
    ),
    ("78", " ", None),
]
PROFILES = [
    ("bare", None, None, None, None),
    (
        "messy",
        [
            "STATUS",
            None,
            "status",
            "TRADE_KEY",
            "PRICE",
            "TRADE_IN",
            "INVOICE_DATE",
            "STATUS",
        ],
        ["released\t", None, " PENDING", "On_Hold", "", "Released"],
        [
            ("Pending", "red"),
            ("pending", ""),
            None,
            (None, "blue"),
            ("INVOICED", '"><b'),
            ("Released", None),
        ],
        [" A@example.com\u00a0", "", None, "b@example.com", "b@example.com"],
    ),
]

# Intervals and jitter that place changes exactly on, or just either side of, session, alert and run boundaries.
TIME_INTERVALS = [
    timedelta(minutes=minutes) for minutes in (0, 0, 1, 30, 30, 90, 24 * 60, 72 * 60)
]
TIME_JITTERS = [timedelta(microseconds=offset) for offset in (0, 0, 0, 1, -1)]
START_TIMES = [
    datetime(2024, 4, day, 16, 30) for day in (1, 5, 6, 15, 23, 24, 26, 27)
] + [datetime(2024, 4, 24)]


def _pad(text: str | None, width: int) -> str | None:
    return None if text is None else text.ljust(width)


def _random_line_values(rng: Random) -> tuple:
    account, cost_centre = rng.choice(
        GL_ACCOUNTS if rng.random() < 0.8 else EDGE_CASE_GL_ACCOUNTS
    )
    sale = (
        _pad(rng.choice(["41010", "42010", "4101", "", None]), 5),
        _pad(rng.choice(SALE_COST_CENTRES), 3),
    )
    return (
        _pad(rng.choice(STOCK_NUMBERS), 10),
        *sale,
        _pad(account, 5),
        _pad(cost_centre, 3),
    )


def _random_header_values(rng: Random) -> tuple:
    return rng.choice(STATUSES), rng.choice(
        DATES if rng.random() < 0.7 else EDGE_CASE_DATES
    )


def _random_line_keys(rng: Random, invoice_key: tuple, count: int) -> list[tuple]:
    choices = ([1, 1, 11], "LLLLTTTTMt1 ", [1, 2, 11])
    return [(*invoice_key, *map(rng.choice, choices)) for _ in range(count)]


def _generate_change_log(rng: Random, bursts: list[list[tuple]]) -> list[tuple]:
    """Convert each burst of rows into successive timestamped CDC events. Change IDs are assigned in random order."""
    changes = []
    for burst in bursts:
        base_time = rng.choice(START_TIMES)
        for row in burst:
            base_time += rng.choice(TIME_INTERVALS)
            changed_at = base_time + rng.choice(TIME_JITTERS)
            captured_at = (
                changed_at
                + timedelta(hours=rng.choice([0, 1, 200]))
                + rng.choice(TIME_JITTERS)
            )
            changes.append(
                (
                    changed_at,
                    captured_at,
                    rng.choice("IIUUUUDd "),
                    rng.choice(["ANA ", "BO", None]),
                    *row,
                )
            )
    return [
        (change_id, *change)
        for change_id, change in zip(rng.sample(range(9999), len(changes)), changes)
    ]


def _generate_export_records(rng: Random, lines: list[tuple]) -> list[tuple]:
    raw_records = [
        None,
        "",
        "|" * 11,
        "|" * 12,
        "company|division|branch|invoice|segment|line_type|seq|a|b|c|d|e",
    ]
    for line in rng.choices(lines[: len(lines) // 3], k=150):
        fields = ["" if value is None else str(value) for value in line]
        if rng.random() < 0.5:
            fields[rng.randrange(12)] = rng.choice(EDGE_CASE_FIELDS)
        raw_records.append("|".join(fields))
    return [
        (record_id, "lines.txt", text) for record_id, text in enumerate(raw_records)
    ]


def _duplicate_and_shuffle(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows_with_duplicates = (
        rows + rng.choices(rows, k=len(rows) // 5) + [rng.choice(rows)] * 20
    )
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def build(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    invoice_keys = [
        (*branch, number) for branch, number in product(BRANCH_KEYS, INVOICE_NUMBERS)
    ]
    line_keys = [
        key
        for invoice_key in invoice_keys
        for key in _random_line_keys(rng, invoice_key, rng.randrange(14))
    ]
    lines = [(*key, *_random_line_values(rng)) for key in dict.fromkeys(line_keys)]
    headers = [
        (*invoice_key, *_random_header_values(rng))
        for invoice_key in invoice_keys
        if rng.random() < 0.9
    ]
    units = [
        (*division, _pad(stock_no, 12), rng.choice(UNIT_TYPES), rng.choice(SALESPEOPLE))
        for division in dict.fromkeys(branch[:2] for branch in BRANCH_KEYS)
        for stock_no in dict.fromkeys(STOCK_NUMBERS)
        if stock_no is not None and rng.random() < 0.9
    ]
    line_edits = [
        [
            (*key, *_random_line_values(rng), rng.choice([None, "two\nlines  "]))
            for key in _random_line_keys(rng, invoice_key, 5)
        ]
        for invoice_key in rng.choices(invoice_keys, k=45)
    ]
    conflicting_edits = [
        [
            (*line[:10], *rng.choice([line[10:], GL_ACCOUNTS[0], (None, None)]), None)
            for _ in range(8)
        ]
        for line in rng.sample([line for line in lines if line[5] == "T"], 8)
    ]
    header_edits = [
        [(*invoice_key, *_random_header_values(rng)) for _ in range(4)]
        for invoice_key in rng.choices(invoice_keys, k=45)
    ]
    return {
        "invoice_lines": _duplicate_and_shuffle(rng, lines),
        "invoice_headers": _duplicate_and_shuffle(rng, headers),
        "units": _duplicate_and_shuffle(rng, units),
        "line_changes": _duplicate_and_shuffle(
            rng, _generate_change_log(rng, line_edits + conflicting_edits)
        ),
        "header_changes": _duplicate_and_shuffle(
            rng, _generate_change_log(rng, header_edits)
        ),
        "line_exports": _generate_export_records(rng, lines),
        "account_rules": RULES,
        "routes": ROUTES,
        "route_overrides": [("QX",), ("ZQ ",), ("ZQ ",), ("998",)],
        "report_settings": PROFILES,
    }
