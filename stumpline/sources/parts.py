"""Table parts: partition folders that each hold one load or a range of compacted loads."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace

_PART_NAME_PATTERN = re.compile(r"load=(\d+)(?:to(\d+)r(\d+))?")


@dataclass(frozen=True)
class Part:
    """Loads ``first`` through ``last``. Revision 0 is a single load as originally written.

    A rewritten part supersedes the parts whose loads it covers. The atomic rename that
    publishes it therefore also invalidates them, so a crash cannot lose or duplicate rows.
    """

    first: int
    last: int
    revision: int = 0

    @property
    def label(self) -> str:
        return (
            f"{self.first}to{self.last}r{self.revision}"
            if self.revision
            else str(self.first)
        )

    @property
    def name(self) -> str:
        return f"load={self.label}"

    @property
    def loads(self) -> range:
        return range(self.first, self.last + 1)

    def revised(self) -> Part:
        return replace(self, revision=self.revision + 1)


def resolve_parts(names: Iterable[str]) -> tuple[list[Part], list[Part]]:
    """Parse folder names and return the current parts, in load order, and the superseded parts."""
    parts = (
        Part(*_numbers(*match.groups()))
        for match in map(_PART_NAME_PATTERN.fullmatch, names)
        if match
    )
    current: list[Part] = []
    superseded: list[Part] = []
    for part in sorted(
        parts, key=lambda part: (part.first, -part.last, -part.revision)
    ):
        (superseded if current and part.last <= current[-1].last else current).append(
            part
        )
    return current, superseded


def _numbers(
    first: str, last: str | None, revision: str | None
) -> tuple[int, int, int]:
    return int(first), int(last or first), int(revision or 0)
