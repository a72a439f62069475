"""Fuzzy matching of words against a lexicon within a maximum Levenshtein distance."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

ANY_ENDING = "*"
MAX_STATES = 100_000

_DEAD, _START, _UNKNOWN = 0, 1, -1

State = frozenset[tuple[int, int]]


class FuzzyLexicon:
    """The Levenshtein automaton of a word, intersected with a trie of the terms.

    A state is the set of trie nodes reachable from the input so far, each with its minimum edit
    count. States and transitions are computed lazily and cached in a transition table, so whole
    arrays of words advance with one vectorized lookup per character.

    A term may end in the wildcard `ANY_ENDING`, which matches one or more characters.
    """

    def __init__(self, terms: Sequence[str], max_edits: Sequence[int]) -> None:
        alphabet = sorted({ord(char) for term in terms for char in term})
        # Symbol 0 represents every character that does not appear in any term.
        self._symbols = np.zeros(max(alphabet, default=0) + 2, np.int32)
        self._symbols[alphabet] = np.arange(len(alphabet)) + 1
        self._any_letter = int(self._symbols.take(ord(ANY_ENDING), mode="clip"))
        self._max_edits = list(max_edits)
        self._children: list[dict[int, int]] = [{}]
        self._budget = [max(max_edits, default=0)]
        self._term_at: dict[int, int] = {}
        for term_id, term in enumerate(terms):
            self._insert(term_id, term)
        self._forget()

    def match(
        self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of matching words, their nearest terms and the edit distances.

        Each word is `codes[start:end]` and must not be empty. Ties go to the term listed first.
        """
        if len(self._states) > MAX_STATES:
            self._forget()
        symbols = self._symbols.take(codes, mode="clip")
        final_states = np.full(len(starts), _DEAD)
        word_ids = np.arange(len(starts))
        positions = starts
        states = np.full(len(starts), _START)
        while len(word_ids):
            states = self._advance(states, symbols[positions])
            positions = positions + 1
            at_end = positions == ends[word_ids]
            final_states[word_ids[at_end]] = states[at_end]
            active = np.flatnonzero(~at_end & (states != _DEAD))
            word_ids = word_ids[active]
            positions = positions[active]
            states = states[active]
        matched = np.flatnonzero(self._accepts[final_states, 1] >= 0)
        edits, terms = self._accepts[final_states[matched]].T
        return matched, terms, edits

    def _insert(self, term_id: int, term: str) -> None:
        node = 0
        for char in term:
            symbol = int(self._symbols[ord(char)])
            node = self._children[node].setdefault(symbol, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._budget.append(0)
            self._budget[node] = max(self._budget[node], self._max_edits[term_id])
        if term.endswith(ANY_ENDING):
            self._children[node][self._any_letter] = node
        self._term_at.setdefault(node, term_id)

    def _forget(self) -> None:
        self._states: list[State] = []
        self._numbers: dict[State, int] = {}
        self._moves = np.full((64, self._symbols.max() + 1), _UNKNOWN, np.int32)
        self._accepts = np.full((64, 2), _UNKNOWN, np.int32)
        self._number([])
        self._number([(0, 0)])

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        n_symbols = self._moves.shape[1]
        transitions = states * n_symbols + symbols
        for transition in np.unique(
            transitions[self._moves.take(transitions) == _UNKNOWN]
        ).tolist():
            state, symbol = divmod(transition, n_symbols)
            target = self._number(self._read(self._states[state], symbol))
            self._moves[state, symbol] = target
        return self._moves.take(transitions).astype(np.intp)

    def _read(self, state: State, symbol: int) -> list[tuple[int, int]]:
        """Return the (node, edits) pairs reached by a match, insertion or substitution."""
        reached = []
        for node, edits in state:
            children = self._children[node]
            for matching_symbol in children.keys() & {symbol, self._any_letter}:
                reached.append((children[matching_symbol], edits))
            if edits < self._budget[node]:
                reached += [
                    (target, edits + 1) for target in (node, *children.values())
                ]
        return reached

    def _number(self, reached: list[tuple[int, int]]) -> int:
        """Get or create the state id for these nodes and those reachable through deletions."""
        min_edits: dict[int, int] = {}
        while reached:
            node, edits = reached.pop()
            if edits < min_edits.get(node, self._budget[node] + 1):
                min_edits[node] = edits
                if edits < self._budget[node]:
                    reached += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        state = frozenset(min_edits.items())
        if state not in self._numbers:
            self._add(state)
        return self._numbers[state]

    def _add(self, state: State) -> None:
        state_id = self._numbers[state] = len(self._states)
        self._states.append(state)
        if state_id == len(self._moves):
            self._moves = np.concatenate(
                [self._moves, np.full_like(self._moves, _UNKNOWN)]
            )
            self._accepts = np.concatenate(
                [self._accepts, np.full_like(self._accepts, _UNKNOWN)]
            )
        candidates = [
            (edits, self._term_at[node])
            for node, edits in state
            if node in self._term_at
        ]
        matches = [
            (edits, term_id)
            for edits, term_id in candidates
            if edits <= self._max_edits[term_id]
        ]
        if matches:
            self._accepts[state_id] = min(matches)
