"""Find the minimum-cost edit script that makes a conversation's roles alternate.

A conversation is valid if it is empty, or consists of user/assistant turn pairs after at most one
system turn. This is solved as a shortest path over a graph with one vertex per row and state of
that grammar.

Each path weight is packed into one integer, with the cost in the high digits. Below them, each row
has two octal digits for its edit codes, right-padded with zero: an optional insertion, then the
edit to the row itself. Two consecutive insertions are never optimal. Codes are numbered
alphabetically, so the smallest integer identifies the minimum-cost path, breaks ties
lexicographically, and encodes the edit script.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

DELETE, INSERT, KEEP, REROLE = LETTERS = "DIKR"
SOUND, BLANK, DUPLICATE, TRUNCATED = FAULTS = "-bdt"
SYSTEM, USER, ASSISTANT, OTHER = INITIALS = "suao"

# Merge spans in batches of this size so that most additions operate on small integers.
SPANS_AT_ONCE = 512

# A state is the role initial of the previous turn. It maps to the role initials allowed next.
_START = ""
_FOLLOWERS = {_START: USER + SYSTEM, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_END = "$"
_FIELD_BITS = 6


class EditCosts(NamedTuple):
    """Cost per edit, plus the penalty for retaining a truncated row. `KEEP` itself is free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class _Edge(NamedTuple):
    source: str
    target: str
    cost: int
    digits: int


class _Span(NamedTuple):
    """Edges spanning consecutive rows. `bits` is the width of their packed edit codes."""

    bits: int
    edges: list[_Edge]


class EditPlanner:
    """Finds minimum-cost edit scripts for conversations, given the edit costs."""

    def __init__(self, costs: EditCosts) -> None:
        if min(costs) < 0 or not costs.rerole or costs.delete >= 2 * costs.insert:
            raise ValueError(
                "edits must cost something, and a deletion less than two insertions"
            )
        self._costs = costs
        self._rows = {
            row: self._span(list(self._row_edits(*row)))
            for row in itertools.product(INITIALS, FAULTS)
        }
        self._ending = self._span(
            [(state, _END, 0, "") for state in (_START, ASSISTANT)]
        )

    def cheapest(self, initials: str, faults: str) -> tuple[int, str]:
        """Return the minimum cost and its edit script for the given role initials and faults."""
        spans = [
            *(self._rows[row] for row in zip(initials, faults, strict=True)),
            self._ending,
        ]
        while len(spans) > SPANS_AT_ONCE:
            spans = [
                _merge_spans(batch, _FOLLOWERS)
                for batch in itertools.batched(spans, SPANS_AT_ONCE)
            ]
        (path,) = _merge_spans(spans, [_START]).edges
        digits = format(path.digits, "o").replace("0", "")
        return path.cost, "".join(LETTERS[int(digit) - 1] for digit in digits)

    def _row_edits(
        self, initial: str, fault: str
    ) -> Iterator[tuple[str, str, int, str]]:
        penalty = self._costs.truncated * (fault == TRUNCATED)
        for state, next_roles in _FOLLOWERS.items():
            yield state, state, self._costs.delete, DELETE
            if fault not in (BLANK, DUPLICATE):
                yield state, next_roles[0], self._costs.rerole + penalty, REROLE
                if initial in next_roles:
                    yield state, initial, penalty, KEEP

    def _span(self, edits: Sequence[tuple[str, str, int, str]]) -> _Span:
        """Build a span with edges for each edit, with and without a preceding insertion."""
        after_insertion = [
            (state, target, self._costs.insert + cost, INSERT + code)
            for source, target, cost, code in edits
            for state, next_roles in _FOLLOWERS.items()
            if next_roles[0] == source
        ]
        edges = [
            _Edge(*edit, _encode_edit_letters(codes))
            for *edit, codes in (*edits, *after_insertion)
        ]
        return _Span(_FIELD_BITS, edges)


def iter_output_initials(initials: str, audit: str) -> Iterator[str | None]:
    """Yield the resulting role initial for each edit code in `audit`, or None for a deletion."""
    state, input_roles = _START, iter(initials)
    for code in audit:
        initial = None if code == INSERT else next(input_roles)
        if code != DELETE:
            state = initial if code == KEEP else _FOLLOWERS[state][0]
        yield None if code == DELETE else state


def _encode_edit_letters(codes: str) -> int:
    return int("".join(str(LETTERS.index(code) + 1) for code in codes).ljust(2, "0"), 8)


def _merge_spans(spans: Sequence[_Span], sources: Iterable[str]) -> _Span:
    """Merge consecutive spans, keeping the shortest path from each of `sources` to each state."""
    bits = sum(span.bits for span in spans)
    edges = []
    for origin in sources:
        min_weights, shift = {origin: 0}, bits
        for span in spans:
            shift -= span.bits
            next_weights: dict[str, int] = {}
            for source, target, cost, digits in span.edges:
                if source in min_weights:
                    weight = min_weights[source] + (cost << bits) + (digits << shift)
                    next_weights[target] = min(weight, next_weights.get(target, weight))
            min_weights = next_weights
        for target, weight in min_weights.items():
            edges.append(
                _Edge(origin, target, weight >> bits, weight & (1 << bits) - 1)
            )
    return _Span(bits, edges)
