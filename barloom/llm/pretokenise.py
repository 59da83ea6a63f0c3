"""Pre-tokenise text into the pieces that byte-level BPE encodes separately, without a regex engine.

The pieces match the standard split pattern of byte-level vocabularies: an English contraction, a
run of letters, numbers or other symbols with an optional leading space, or a run of whitespace
excluding its last character when more text follows.

A small finite automaton reads character classes. Each character maps to its transition function,
and function composition is associative, so a parallel prefix scan computes the state after every
character in a few array passes. The surrounding states determine whether a character starts a piece.
"""

from __future__ import annotations

from enum import IntEnum
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.llm.arrays import classify_code_points, code_points

# Character classes of the pattern. BREAK separates two texts; STMD, RV, E and L are the letters
# of the contractions 's, 't, 'm, 'd, 're, 've and 'll.
Kind = IntEnum(
    "Kind", "BREAK SPACE BLANK QUOTE STMD RV E L LETTER NUMBER SIGN", start=0
)
# Automaton states. QUOTE is an apostrophe that starts a piece and may begin a contraction.
State = IntEnum(
    "State",
    "START SPACE BLANK QUOTE QUOTE_RV QUOTE_L CONTRACTION LETTER NUMBER SIGN",
    start=0,
)

_KINDS_BY_CHARS = {" ": Kind.SPACE, "'": Kind.QUOTE, "stmd": Kind.STMD, "rv": Kind.RV}
_KINDS_BY_CHARS |= {"e": Kind.E, "l": Kind.L}
# Arrow treats the four ASCII separators as whitespace; Unicode's White_Space property does not.
_KINDS_BY_CHARS["\x1c\x1d\x1e\x1f"] = Kind.SIGN

_DEFAULT_TRANSITIONS = {
    Kind.BREAK: State.START,
    Kind.SPACE: State.SPACE,
    Kind.BLANK: State.BLANK,
    Kind.QUOTE: State.QUOTE,
    Kind.NUMBER: State.NUMBER,
    Kind.SIGN: State.SIGN,
}
_CONTEXT_TRANSITIONS = {
    (State.SPACE, Kind.QUOTE): State.SIGN,
    (State.SIGN, Kind.QUOTE): State.SIGN,
    (State.QUOTE, Kind.QUOTE): State.SIGN,
    (State.QUOTE, Kind.STMD): State.CONTRACTION,
    (State.QUOTE, Kind.RV): State.QUOTE_RV,
    (State.QUOTE, Kind.L): State.QUOTE_L,
    (State.QUOTE_RV, Kind.E): State.CONTRACTION,
    (State.QUOTE_L, Kind.L): State.CONTRACTION,
}
# For each state, the previous states whose piece it continues, in addition to a leading space.
_CONTINUES_FROM = {
    State.CONTRACTION: set(State),
    State.LETTER: {State.LETTER, State.QUOTE_RV, State.QUOTE_L},
    State.NUMBER: {State.NUMBER},
    State.SIGN: {State.SIGN, State.QUOTE},
}


def _classify_characters(characters: pa.Array) -> np.ndarray:
    conditions = [
        *(
            (pc.is_in(characters, pa.array([*chars])), kind)
            for chars, kind in _KINDS_BY_CHARS.items()
        ),
        (pc.utf8_is_space(characters), Kind.BLANK),
        (pc.utf8_is_alpha(characters), Kind.LETTER),
        (pc.utf8_is_numeric(characters), Kind.NUMBER),
    ]
    masks, kinds = zip(*conditions, strict=True)
    return np.select(list(map(np.asarray, masks)), kinds, Kind.SIGN)


def _step(state: State, kind: Kind) -> State:
    return _CONTEXT_TRANSITIONS.get(
        (state, kind), _DEFAULT_TRANSITIONS.get(kind, State.LETTER)
    )


def _starts_piece(prev_state: State, state: State, next_state: State) -> bool:
    whitespace = (State.SPACE, State.BLANK)
    if state in whitespace:
        return prev_state not in whitespace or next_state not in (
            *whitespace,
            State.START,
        )
    if state in (State.QUOTE_RV, State.QUOTE_L):
        return next_state != State.CONTRACTION
    return prev_state != State.SPACE and prev_state not in _CONTINUES_FROM.get(
        state, ()
    )


def _build_transition_monoid() -> tuple[np.ndarray, np.ndarray]:
    """Return every transition function a string can induce, and their composition table.

    Each ``Kind`` value is also the index of its own transition function.
    """
    functions = [tuple(_step(state, kind) for state in State) for kind in Kind]

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    while new_functions := {
        compose(*pair) for pair in product(functions, repeat=2)
    } - set(functions):
        functions += sorted(new_functions)
    table = [
        [functions.index(compose(first, second)) for second in functions]
        for first in functions
    ]
    return np.array(functions, np.uint8), np.array(table, np.uint8)


_FUNCTIONS, _COMPOSITIONS = _build_transition_monoid()
_STARTS_PIECE = np.array(
    [_starts_piece(*states) for states in product(State, repeat=3)]
)


def _compose(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _COMPOSITIONS.take(first * np.uint16(len(_FUNCTIONS)) + second)


def _prefix_scan(functions: np.ndarray) -> np.ndarray:
    """Return the composition of every prefix, using a work-efficient scan over adjacent pairs."""
    if len(functions) < 2:
        return functions
    prefixes = functions.copy()
    prefixes[1::2] = _prefix_scan(_compose(functions[:-1:2], functions[1::2]))
    prefixes[2::2] = _compose(prefixes[1:-1:2], functions[2::2])
    return prefixes


def find_piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which pieces start in the UTF-8 texts delimited by ``offsets``."""
    characters = np.flatnonzero((data & 0xC0) != 0x80)
    kinds = classify_code_points(code_points(data), _classify_characters)
    kinds = np.insert(kinds, np.searchsorted(characters, offsets), Kind.BREAK)
    states = _FUNCTIONS[:, State.START].take(_prefix_scan(kinds)).astype(np.uint16)
    state_triples = (states[:-2] * len(State) + states[1:-1]) * len(State) + states[2:]
    return characters[_STARTS_PIECE.take(state_triples)[kinds[1:-1] != int(Kind.BREAK)]]
