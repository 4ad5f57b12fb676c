"""Run configuration: the audit date and report settings."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta

from ledgerwright.functions.messages import JOURNAL_SUBJECT, OWNER_SUBJECT
from ledgerwright.schemas import REPORT_COLUMNS

RUN_TIME = time(16, 30)

# Digest row background colour for each invoice status.
STATUS_COLORS = {"Invoiced": "#F5B7B1", "Released": "#F5D3B1", "Pending": "#F5ECB1"}


@dataclass(frozen=True)
class AuditRun:
    """Parameters for one audit run, covering all open invoices and those invoiced within the lookback window.

    The run date is passed explicitly rather than read from the system clock, so runs are reproducible.
    """

    run_date: date
    lookback_days: int = 30

    def __post_init__(self) -> None:
        if self.lookback_days < 0:
            raise ValueError(
                f"lookback_days must not be negative, got {self.lookback_days}"
            )

    @property
    def cutoff(self) -> date:
        """The earliest invoice date (inclusive) for which invoiced deals are reported."""
        return self.run_date - timedelta(days=self.lookback_days)

    @property
    def starts_at(self) -> datetime:
        """The scheduled start time of the run, also shown on its reports."""
        return datetime.combine(self.run_date, RUN_TIME)

    @property
    def tag(self) -> str:
        """The run date in ISO format, used to tag the run's stored outputs."""
        return self.run_date.isoformat()


@dataclass(frozen=True)
class ReportSettings:
    """Layout and recipient settings for the digests.

    ``status_order`` lists the highest-priority status first. ``cc`` applies to owner messages only.
    """

    reviewer: str
    cc: Sequence[str | None] = ()
    wanted_columns: Sequence[str] = tuple(REPORT_COLUMNS)
    right_aligned: Sequence[str] = ()
    status_order: Sequence[str] = ("Invoiced", "Released", "Pending")
    status_colors: Mapping[str, str] = field(default_factory=STATUS_COLORS.copy)
    owner_subject: str = OWNER_SUBJECT
    journal_subject: str = JOURNAL_SUBJECT

    def __post_init__(self) -> None:
        for name in ("cc", "wanted_columns", "right_aligned", "status_order"):
            if isinstance(getattr(self, name), str):
                raise ValueError(f"{name} must be a list, not a single text")
