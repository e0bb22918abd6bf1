r"""Pretokenize texts into the pieces that byte-level BPE encodes separately, using array operations instead of a regex.

The pieces are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a class that encodes the pattern's limited lookahead, which reduces matching to a small
finite automaton. Each class defines a state transition function. Function composition is associative, so a parallel
prefix scan computes the state after every code point in a logarithmic number of vectorized steps.
"""

import sys
from enum import IntEnum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.llm.arrays import to_binary_array
from tastemill.llm.blocks import Block

# LAST_BLANK (a space) and LAST_WHITE (other whitespace) end a whitespace run that is followed by non-whitespace.
# QUOTE_1 and QUOTE_2 are apostrophes that start a one- or two-letter contraction suffix.
Kind = IntEnum(
    "Kind", "OTHER LETTER NUMBER WHITE LAST_BLANK LAST_WHITE QUOTE_1 QUOTE_2", start=0
)
State = IntEnum(
    "State",
    "CLOSED IN_OTHER IN_LETTERS IN_NUMBERS IN_WHITE AFTER_BLANK OWES_1 OWES_2",
    start=0,
)

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Arrow treats the ASCII separator characters as whitespace, but Unicode does not.
NON_WHITESPACE_CONTROLS = slice(0x1C, 0x20)

_RUN_STATES = {
    Kind.LETTER: State.IN_LETTERS,
    Kind.NUMBER: State.IN_NUMBERS,
    Kind.WHITE: State.IN_WHITE,
} | dict.fromkeys((Kind.OTHER, Kind.QUOTE_1, Kind.QUOTE_2), State.IN_OTHER)
_PIECE_START_STATES = _RUN_STATES | {
    Kind.LAST_BLANK: State.AFTER_BLANK,
    Kind.LAST_WHITE: State.CLOSED,
    Kind.QUOTE_1: State.OWES_1,
    Kind.QUOTE_2: State.OWES_2,
}


def _transition(state: State, kind: Kind) -> tuple[State, bool]:
    """Return the next state and whether the code point starts a new piece."""
    if kind == Kind.LETTER and state in (State.OWES_1, State.OWES_2):
        return State.OWES_1 if state == State.OWES_2 else State.CLOSED, False
    if kind in _RUN_STATES and state in (_RUN_STATES[kind], State.AFTER_BLANK):
        return _RUN_STATES[kind], False
    return _PIECE_START_STATES[kind], True


class Pretokenizer(NamedTuple):
    """Lookup tables for the prefix scan, about 1 MB in total.

    Transition functions are numbered in order: one per class, then one per class at the start of a text (these ignore
    the previous state), then all their compositions.
    """

    kinds: np.ndarray
    composed: np.ndarray
    outcomes: np.ndarray
    opens: np.ndarray

    @classmethod
    def build(cls) -> "Pretokenizer":
        """Build the lookup tables from Arrow's Unicode data and the automaton."""
        transitions = [
            tuple(_transition(state, kind)[0] for state in State) for kind in Kind
        ]
        transitions += [
            (transition[State.CLOSED],) * len(State) for transition in transitions
        ]
        base_transitions = list(transitions)
        for first in transitions:
            transitions += sorted(
                {tuple(second[state] for state in first) for second in base_transitions}
                - set(transitions)
            )
        transition_ids = {transition: i for i, transition in enumerate(transitions)}
        composed = [
            [
                transition_ids[tuple(second[state] for state in first)]
                for second in transitions
            ]
            for first in transitions
        ]
        end_states = [transition[State.CLOSED] for transition in transitions]
        starts_piece = [
            [_transition(state, kind)[1] for kind in Kind] for state in State
        ]
        return cls(
            _code_point_kinds(),
            np.array(composed, np.uint8),
            np.array(end_states, np.uint8),
            np.array(starts_piece),
        )

    def piece_starts(self, block: Block) -> np.ndarray:
        """Return each piece's starting byte offset. A piece ends where the next starts and never spans two texts."""
        offsets = np.flatnonzero(np.frombuffer(block.data, np.uint8) >> 6 != 0b10)
        code_points = np.frombuffer(block.data.decode().encode("utf-32-le"), "<u4")
        starts_text = np.zeros(len(code_points) + 1, bool)
        starts_text[np.searchsorted(offsets, block.bounds)] = True
        kinds = self._classify(code_points, starts_text)
        next_states = self.outcomes.take(
            self._scan(kinds + np.uint8(len(Kind)) * starts_text[:-1])
        )
        return offsets.compress(
            starts_text[:-1] | _look_up(self.opens, np.roll(next_states, 1), kinds)
        )

    def _classify(self, code_points: np.ndarray, starts_text: np.ndarray) -> np.ndarray:
        kinds = self.kinds.take(code_points)
        is_whitespace = kinds == Kind.WHITE.value
        run_ends = np.flatnonzero(
            is_whitespace & ~np.roll(is_whitespace, -1) & ~starts_text[1:]
        )
        kinds[run_ends] = np.where(
            code_points[run_ends] == ord(" "), Kind.LAST_BLANK, Kind.LAST_WHITE
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in CONTRACTIONS:
            candidates = apostrophes
            for offset, letter in enumerate(suffix, 1):
                candidates = candidates[~starts_text[candidates + offset]]
                candidates = candidates[code_points[candidates + offset] == ord(letter)]
            kinds[candidates] = Kind.QUOTE_1 if len(suffix) == 1 else Kind.QUOTE_2
        return kinds

    def _scan(self, transition_ids: np.ndarray) -> np.ndarray:
        """Compute an inclusive prefix scan: compose adjacent pairs, scan them recursively, then fill in the rest."""
        prefixes = transition_ids.copy()
        if len(transition_ids) > 1:
            prefixes[1::2] = self._scan(
                _look_up(self.composed, transition_ids[:-1:2], transition_ids[1::2])
            )
            prefixes[2::2] = _look_up(
                self.composed, prefixes[1:-1:2], transition_ids[2::2]
            )
        return prefixes


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows * np.uint16(table.shape[1]) + columns)


def _code_point_kinds() -> np.ndarray:
    text = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    data = text.encode(errors="replace")
    bounds = np.append(
        np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 != 0b10), len(data)
    )
    characters = to_binary_array(data, bounds).cast(pa.large_string())
    predicates = {
        Kind.LETTER: pc.utf8_is_alpha,
        Kind.NUMBER: pc.utf8_is_numeric,
        Kind.WHITE: pc.utf8_is_space,
    }
    kinds = np.full(len(characters), Kind.OTHER, np.uint8)
    for kind, predicate in predicates.items():
        kinds[predicate(characters).to_numpy(zero_copy_only=False)] = kind
    kinds[NON_WHITESPACE_CONTROLS] = Kind.OTHER
    return kinds
