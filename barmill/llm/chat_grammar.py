"""A chat template grammar for rendering, parsing and validating conversations.

    conversation = turn*
    turn         = opening field separator field closing newline
    field        = (backslash any-character | a character that does not start a control string)*

The first field is the role and the second is the text. The separator is treated as a control
string only in the role field.
"""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from barmill.errors import SettingsError

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
# Escape levels for a turn: no escaping, control strings and backslashes, or every character.
_NOTHING, _CONTROLS, _EVERYTHING = range(3)


class Turn(NamedTuple):
    """A conversation turn: the speaker's role and the message text."""

    role: str
    text: str


class RenderedTurns(NamedTuple):
    """Rendered text with its loss mask spans and the number of turns that required escaping."""

    text: str
    loss_spans: list[tuple[int, int]]
    n_escaped: int


def unescape(field: str) -> str:
    """Remove backslash escapes from a rendered field."""
    return _ESCAPED.sub(r"\1", field) if "\\" in field else field


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that delimit a turn, and the roles included in the training loss."""

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    loss_roles: Collection[str] = ("assistant",)

    def __post_init__(self) -> None:
        if any(
            not control or "\\" in control
            for control in (self.opening, self.separator, self.closing)
        ):
            raise SettingsError("a control string cannot be empty or hold a backslash")

    def render(self, turns: Sequence[Turn]) -> RenderedTurns:
        """Render turns, raising the escape level of conflicting ones until the text round-trips."""
        levels = [_NOTHING] * len(turns)
        while True:
            rendered = self._write(turns, levels)
            if self.parse(rendered.text) == list(turns):
                return rendered
            conflicts = [
                self.parse(self._write([turn], [level]).text) != [turn]
                for turn, level in zip(turns, levels)
            ]
            # If every turn round-trips on its own, a control string spans a turn boundary.
            has_boundary_conflict = not any(conflicts)
            levels = [
                level + (conflict or has_boundary_conflict)
                for level, conflict in zip(levels, conflicts)
            ]
            if max(levels) > _EVERYTHING:
                raise SettingsError(f"no escaping makes {self} unambiguous")

    def parse(self, text: str) -> list[Turn] | None:
        """Parse turns left to right without backtracking. Return None if ``text`` is malformed."""
        turns, position = [], 0
        while position < len(text):
            if not (match := self._turn.match(text, position)):
                return None
            turns.append(Turn(unescape(match[1]), unescape(match[2])))
            position = match.end()
        return turns

    def _write(self, turns: Sequence[Turn], levels: Sequence[int]) -> RenderedTurns:
        parts, spans, position = [], [], 0
        for turn, level in zip(turns, levels):
            role, text = map(_escape, turn, self._controls, (level, level))
            header = f"{self.opening}{role}{self.separator}"
            if turn.role in self.loss_roles:
                spans.append(
                    (position + len(header), position + len(header) + len(text))
                )
            parts.append(f"{header}{text}{self.closing}\n")
            position += len(parts[-1])
        return RenderedTurns(
            "".join(parts), spans, sum(level > _NOTHING for level in levels)
        )

    @property
    def _controls(self) -> tuple[tuple[str, ...], tuple[str, ...]]:
        """The control strings for the role field and the text field, respectively."""
        return (self.opening, self.closing, self.separator), (
            self.opening,
            self.closing,
        )

    @cached_property
    def _turn(self) -> re.Pattern:
        role_pattern, text_pattern = map(_field_pattern, self._controls)
        opening, separator, closing = map(
            re.escape, (self.opening, self.separator, self.closing)
        )
        return re.compile(
            f"{opening}({role_pattern}){separator}({text_pattern}){closing}\n",
            re.DOTALL,
        )


def _field_pattern(controls: Sequence[str]) -> str:
    first_chars = re.escape("".join(sorted({control[0] for control in controls})))
    control_pattern = "|".join(map(re.escape, controls))
    return rf"(?:[^\\{first_chars}]++|\\.|(?!{control_pattern})[^\\])*+"


def _escape(field: str, controls: Sequence[str], level: int) -> str:
    if level == _NOTHING:
        return field
    if level == _EVERYTHING:
        return "".join(f"\\{character}" for character in field)
    # Insert the backslash inside the control string so that tokenizers cannot match it either.
    insertion_patterns = [
        f"(?<={re.escape(control[:-1])})(?={re.escape(control[-1])})"
        for control in controls
    ]
    return re.sub("|".join([r"(?=\\)", *insertion_patterns]), r"\\", field)
