"""Declarative chat templates: turn markers, loss masking and allowed role transitions."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

START_STATE = "start"

# An optional system turn, then alternating user and assistant turns. Each state maps allowed roles to the next state.
ALTERNATING_TRANSITIONS = {
    START_STATE: {"system": "instructed", "user": "asked"},
    "instructed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked"},
}


class Segment(NamedTuple):
    """A span of formatted text. Markers are flagged as ``control``; all other text is escaped."""

    text: str
    loss: bool
    control: bool


@dataclass(frozen=True)
class TurnFormat:
    """A turn's opening and closing markers, and whether its text and closing marker are included in the loss."""

    opening: str
    closing: str
    loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A finite-state machine over roles that emits formatted segments for each turn.

    ``controls`` are reserved strings that must not appear unescaped in turn text. Markers contain these strings, and
    escaping inserts a backslash after their first character to prevent marker injection. For a role with no entry in
    ``formats``, the role name is wrapped in the ``other_role`` markers and its text in the ``other_text`` markers.
    """

    formats: Mapping[str, TurnFormat]
    other_role: TurnFormat
    other_text: TurnFormat
    controls: tuple[str, ...]
    transitions: Mapping[str, Mapping[str, str]]
    final_states: frozenset[str]

    def __post_init__(self) -> None:
        if not self.controls or any(
            len(control) < 2 or "\\" in control for control in self.controls
        ):
            raise ValueError(
                "a control string has at least two characters and no backslash"
            )
        for fmt in (*self.formats.values(), self.other_role, self.other_text):
            overlaps_itself = any(
                fmt.closing.startswith(fmt.closing[offset:])
                for offset in range(1, len(fmt.closing))
            )
            if overlaps_itself or not any(
                control in fmt.closing for control in self.controls
            ):
                raise ValueError(
                    f"a text could forge the closing marker {fmt.closing!r}"
                )
        target_states = {
            state for allowed in self.transitions.values() for state in allowed.values()
        }
        if (
            undefined_states := ({START_STATE} | target_states | self.final_states)
            - self.transitions.keys()
        ):
            raise ValueError(f"states without transitions: {sorted(undefined_states)}")

    @cached_property
    def _dangerous(self) -> re.Pattern:
        control_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return re.compile("|".join([r"\\", *control_patterns]))

    def escape(self, text: str) -> str:
        """Insert a backslash after each backslash and after the first character of each control string."""
        return self._dangerous.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Remove the backslashes inserted by :meth:`escape`."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def step(self, state: str, role: str) -> tuple[str, str | None]:
        """Return the next state and the violation, if any. An invalid turn leaves the state unchanged."""
        if role in self.transitions[state]:
            return self.transitions[state][role], None
        return state, "out of order" if role in self.formats else "unknown role"

    def segments(self, role: str, text: str) -> list[Segment]:
        """Format one turn as a list of non-empty segments."""
        fallback_parts = [(self.other_role, role), (self.other_text, text)]
        parts = [(self.formats[role], text)] if role in self.formats else fallback_parts
        return [
            segment
            for fmt, content in parts
            for segment in self._wrap(fmt, content)
            if segment.text
        ]

    def _wrap(self, fmt: TurnFormat, text: str) -> Iterator[Segment]:
        yield Segment(fmt.opening, False, True)
        yield Segment(self.escape(text), fmt.loss, False)
        yield Segment(fmt.closing, fmt.closing_loss, True)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text, yielding the role and unescaped text of each turn."""
        sorted_formats = sorted(
            [*self.formats.items(), (None, self.other_role)],
            key=lambda item: -len(item[1].opening),
        )
        position = 0

        def consume(fmt: TurnFormat) -> str:
            nonlocal position
            start = position + len(fmt.opening)
            end = formatted.index(fmt.closing, start)
            position = end + len(fmt.closing)
            return self.unescape(formatted[start:end])

        while position < len(formatted):
            matched = next(
                (
                    item
                    for item in sorted_formats
                    if formatted.startswith(item[1].opening, position)
                ),
                None,
            )
            if matched is None:
                raise ValueError(f"no turn starts at character {position}")
            role, fmt = matched
            yield (
                (consume(fmt), consume(self.other_text))
                if role is None
                else (role, consume(fmt))
            )


INSTRUCTION_TEMPLATE = ChatTemplate(
    formats={
        "system": TurnFormat("<<SYS>>", "<</SYS>>"),
        "user": TurnFormat("<s>[INST] ", " [/INST]"),
        "assistant": TurnFormat(" ", "</s>", loss=True),
    },
    other_role=TurnFormat("[ROLE]", "[/ROLE]"),
    other_text=TurnFormat("", "</s>"),
    controls=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "[ROLE]",
        "[/ROLE]",
    ),
    transitions=ALTERNATING_TRANSITIONS,
    final_states=frozenset({"answered"}),
)
