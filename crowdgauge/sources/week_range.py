"""Select weekly partitions by position, without reading any rows."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

Week = tuple[int, int]


def select_partition_range(
    weeks: Iterable[Week], start: int = 0, end: int | None = None, reverse: bool = False
) -> list[Week]:
    """Return the weeks from position `start` to `end` (exclusive), in chronological order.

    Position 0 is the oldest available week, or the latest if `reverse` is set.
    """
    return sorted(sorted(set(weeks), reverse=reverse)[start:end])


def select_latest_partitions(weeks: Iterable[Week], count: int | None) -> list[Week]:
    """Return the latest `count` weeks in chronological order, or all if it is None or negative."""
    end = None if count is None or count < 0 else count
    return select_partition_range(weeks, 0, end, reverse=True)


@dataclass(frozen=True)
class WeekRange:
    """A positional range of weeks, optionally limited to the `latest` N within that range."""

    start: int = 0
    end: int | None = None
    reverse: bool = False
    latest: int | None = None

    def __post_init__(self) -> None:
        if self.start < 0:
            raise ValueError(f"start cannot be negative: {self.start}")
        if self.end is not None and self.start > self.end:
            raise ValueError(
                f"start ({self.start}) cannot be greater than end ({self.end})"
            )

    def choose(self, weeks: Iterable[Week]) -> list[Week]:
        """Return the `weeks` that fall within this range, in chronological order."""
        in_range = select_partition_range(weeks, self.start, self.end, self.reverse)
        return select_latest_partitions(in_range, self.latest)


ALL_WEEKS = WeekRange()
