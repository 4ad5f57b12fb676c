"""One example invoice per audit, repair and routing rule, with hand-computed results. The desks are fictional."""

from datetime import date, datetime, timedelta
from typing import NamedTuple

from ledgerwright import AuditRun, ReportSettings

RUN = AuditRun(date(2024, 3, 31))
SETTINGS = ReportSettings(
    reviewer="journals@example.com", cc=[" cc@example.com ", "", None]
)

RULES = [
    ("1N", "NEW TILLAGE", "471101"),
    ("1U", "USED TILLAGE", "485101"),
    ("3N", "NEW HAY & FEED", "471103"),
    ("3U", "USED HAY & FEED", "485303"),
]
ROUTES = [
    ("01", "Desk A", "a@example.com"),
    ("08", "Desk A North", " A@Example.com"),
    ("02", "Desk B", "b@example.com"),
    ("201", "Desk B", "b@example.com"),
    ("04", "Desk C", "c@example.com"),
    ("QX", "Desk C", "c@example.com"),
    ("555", "Not overridden", "d@example.com"),
]


class Example(NamedTuple):
    """An invoice with one trade-in. Each sale is ``(sale_cc, unit_type, salesperson)``; a None type omits the unit row."""

    invoice: str
    branch: str
    status_code: str
    ymd: int | None
    booked: tuple[str | None, str | None]
    sales: list[tuple[str, str | None, str | None]]
    issues: list[str] = []
    repaired_to: tuple[str, str] | None = None
    owner: str | None = None


MISCODED_GL_ACCOUNT = ("99999", "901")
NEW = ("101", "N", "100")

EXAMPLES = {
    "suffix comes from the sold line": Example(
        "1001",
        "01",
        "P",
        0,
        MISCODED_GL_ACCOUNT,
        [("107", "N", "555")],
        ["47110107"],
        ("47110", "107"),
        "a",
    ),
    "old but open": Example(
        "1002",
        "02",
        "R",
        20200115,
        MISCODED_GL_ACCOUNT,
        [("302", "U", "100")],
        ["48530302"],
        ("48530", "302"),
        "b",
    ),
    "invoiced on the cutoff": Example(
        "1003", "04", "I", 20240301, MISCODED_GL_ACCOUNT, [NEW], ["47110101"], None, "c"
    ),
    "invoiced a day too early": Example(
        "1004", "04", "I", 20240229, MISCODED_GL_ACCOUNT, [NEW]
    ),
    "invoiced without a date": Example(
        "1005", "01", "I", None, MISCODED_GL_ACCOUNT, [NEW]
    ),
    "void": Example("1006", "01", "X", 20240315, MISCODED_GL_ACCOUNT, [NEW]),
    "already right": Example("1007", "01", "P", 0, ("47110", "101"), [NEW]),
    "blank account": Example("1008", "01", "P", 0, ("     ", "901"), [NEW]),
    "no sold line": Example("1009", "01", "P", 0, MISCODED_GL_ACCOUNT, []),
    "no unit": Example(
        "1010", "01", "P", 0, MISCODED_GL_ACCOUNT, [("101", None, None)]
    ),
    "no rule": Example(
        "1011", "01", "P", 0, MISCODED_GL_ACCOUNT, [("901", "N", "100")]
    ),
    "null cost centre": Example("1012", "01", "P", 0, ("99999", None), [NEW]),
    "override beats branch": Example(
        "1013",
        "01",
        "R",
        None,
        MISCODED_GL_ACCOUNT,
        [("301", "N", "201")],
        ["47110301"],
        ("47110", "301"),
        "b",
    ),
    "padded override, short account": Example(
        "1014",
        "01",
        "R",
        0,
        ("471  ", "1  "),
        [("301", "U", "QX ")],
        ["48530301"],
        ("48530", "301"),
        "c",
    ),
    "repaired but unrouted": Example(
        "1015", "09", "P", 0, MISCODED_GL_ACCOUNT, [NEW], ["47110101"], ("47110", "101")
    ),
    "null salesperson": Example(
        "1016",
        "08",
        "P",
        0,
        MISCODED_GL_ACCOUNT,
        [("108", "N", None)],
        ["47110108"],
        ("47110", "108"),
        "a",
    ),
    "issues that agree": Example(
        "1017",
        "02",
        "P",
        0,
        MISCODED_GL_ACCOUNT,
        [NEW, NEW],
        ["47110101"] * 2,
        ("47110", "101"),
        "b",
    ),
    "issues that conflict": Example(
        "1018",
        "02",
        "P",
        0,
        MISCODED_GL_ACCOUNT,
        [NEW, ("301", "N", "100")],
        ["47110101", "47110301"],
        None,
        "b",
    ),
    "flips on every run": Example(
        "1019",
        "02",
        "P",
        0,
        ("47110", "101"),
        [NEW, ("301", "N", "100")],
        ["47110301"],
        ("47110", "301"),
        "b",
    ),
    "future date, unrouted": Example(
        "1020", "09", "I", 20240415, MISCODED_GL_ACCOUNT, [NEW], ["47110101"]
    ),
    "impossible date": Example(
        "1021",
        "04",
        "P",
        20240230,
        MISCODED_GL_ACCOUNT,
        [NEW],
        ["47110101"],
        ("47110", "101"),
        "c",
    ),
    "override without a route": Example(
        "1022",
        "01",
        "P",
        0,
        MISCODED_GL_ACCOUNT,
        [("101", "N", "998")],
        ["47110101"],
        ("47110", "101"),
    ),
}


def _invoice_key(invoice: str) -> tuple[str, ...]:
    return (
        "01",
        "01",
        next(
            example.branch
            for example in EXAMPLES.values()
            if example.invoice == invoice
        ),
        invoice,
    )


def make_trade_change(
    change_id: int,
    changed_at: datetime,
    invoice: str,
    account: str | None,
    kind: str = "U",
    late: timedelta = timedelta(),
) -> tuple:
    """Build a CDC event in which user ``u<change_id>`` books an example's trade-in to ``account``, cost centre 101."""
    line = (
        *_invoice_key(invoice),
        1,
        "T",
        1,
        f"T<{invoice}>",
        "13210",
        "101",
        account,
        "101",
    )
    return change_id, changed_at, changed_at + late, kind, f"u{change_id}", *line, None


def make_sale_change(
    change_id: int, changed_at: datetime, invoice: str, sale_cc: str, kind: str = "U"
) -> tuple:
    """Build a CDC event that sets the cost centre of an example's first sold line."""
    line = (
        *_invoice_key(invoice),
        1,
        "L",
        1,
        f"S{invoice}-1",
        "41010",
        sale_cc,
        "",
        "",
    )
    return change_id, changed_at, changed_at, kind, f"u{change_id}", *line, None


def make_header_change(
    change_id: int,
    changed_at: datetime,
    invoice: str,
    status_code: str,
    kind: str = "U",
) -> tuple:
    """Build a CDC event that updates an example's status and sets its invoice date to the date of the change."""
    return (
        change_id,
        changed_at,
        changed_at,
        kind,
        f"u{change_id}",
        *_invoice_key(invoice),
        status_code,
        int(f"{changed_at:%Y%m%d}"),
    )


def build(examples=EXAMPLES.values()) -> dict[str, list[tuple]]:
    """Build the source tables for the given examples, with every ledger record duplicated."""
    lines, headers, units = [], [], []
    for example in examples:
        invoice_key = ("01", "01", example.branch, example.invoice)
        headers.append((*invoice_key, example.status_code, example.ymd))
        lines.append(
            (
                *invoice_key,
                1,
                "T",
                1,
                f"T<{example.invoice}>",
                "13210",
                "101",
                *example.booked,
            )
        )
        for seq, (sale_cc, unit_type, salesperson) in enumerate(example.sales, start=1):
            stock_no = f"S{example.invoice}-{seq}"
            lines.append(
                (
                    *invoice_key,
                    1,
                    "L",
                    seq,
                    stock_no.ljust(10),
                    "41010",
                    sale_cc,
                    "     ",
                    "   ",
                )
            )
            if unit_type:
                units.append(("01", "01", stock_no.ljust(12), unit_type, salesperson))
    return {
        "invoice_lines": lines * 2,
        "invoice_headers": headers * 2,
        "units": units * 2,
        "account_rules": RULES,
        "routes": ROUTES,
        "route_overrides": [("201",), ("QX",), ("QX",), ("998",)],
    }
