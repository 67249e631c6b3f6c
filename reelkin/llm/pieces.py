r"""Pre-tokenization for byte-level BPE: splitting texts into the pieces within which merges apply.

The standard pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+`` is
compiled into a deterministic transducer whose transitions emit piece boundaries. Any chunk of text maps the
state before it to the state after it, and these maps compose associatively. A parallel prefix scan (Ladner
and Fischer, 1980) therefore gives the state at every character without a per-character loop.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Collection
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Regex
from tokenizers.normalizers import Replace

from reelkin.llm.arrays import binary_array, flatten_to_bytes

# Character kinds. The last five are letters, distinguished by their role in English contractions.
_SPACE, _BLANK, _APOSTROPHE, _MARK, _DIGIT, _LETTER, _STMD, _RV, _E, _L = _KINDS = (
    range(10)
)
# States: what the current piece consists of. In the last three it may still become a contraction.
(
    _CLOSED,
    _WORD,
    _NUMBER,
    _MARKS,
    _AFTER_SPACE,
    _AFTER_BLANK,
    _QUOTE,
    _QUOTE_RV,
    _QUOTE_L,
) = _STATES = range(9)
# Output flags: a piece starts at the current character, or at the previous one.
_CUT_HERE, _CUT_BEHIND = 1, 2

_START_STATE_BY_KIND = {
    _SPACE: _AFTER_SPACE,
    _BLANK: _AFTER_BLANK,
    _APOSTROPHE: _QUOTE,
    _MARK: _MARKS,
    _DIGIT: _NUMBER,
}
_CONTRACTIONS = {
    (_QUOTE, _STMD): _CLOSED,
    (_QUOTE, _RV): _QUOTE_RV,
    (_QUOTE, _L): _QUOTE_L,
    (_QUOTE_RV, _E): _CLOSED,
    (_QUOTE_L, _L): _CLOSED,
}


def _transition(state: int, kind: int, starts_text: bool) -> tuple[int, int]:
    """Return the next state and the emitted boundary flags."""
    start_state = _START_STATE_BY_KIND.get(kind, _WORD)
    continue_state = _MARKS if start_state == _QUOTE else start_state
    if not starts_text and (state, kind) in _CONTRACTIONS:
        return _CONTRACTIONS[state, kind], 0
    if state in (_QUOTE_RV, _QUOTE_L):
        next_state, flags = _transition(_WORD, kind, starts_text)
        return next_state, flags | _CUT_BEHIND
    if starts_text:
        return start_state, _CUT_HERE
    if state in (_AFTER_SPACE, _AFTER_BLANK):
        if kind in (_SPACE, _BLANK):
            return start_state, 0
        return (
            (continue_state, _CUT_BEHIND)
            if state == _AFTER_SPACE
            else (start_state, _CUT_BEHIND | _CUT_HERE)
        )
    return (
        (continue_state, 0)
        if continue_state == (_MARKS if state == _QUOTE else state)
        else (start_state, _CUT_HERE)
    )


def _build_composition_table(
    maps: list[tuple[int, ...]],
) -> tuple[list[tuple[int, ...]], np.ndarray]:
    """Return the closure of ``maps`` under composition, and a table with the id of map ``a`` then ``b`` at ``[a, b]``."""
    closure = list(dict.fromkeys(maps))
    for first in closure:
        compositions = dict.fromkeys(
            tuple(second[state] for state in first) for second in maps
        )
        closure.extend(
            [composed for composed in compositions if composed not in closure]
        )
    table = np.zeros((len(closure), 256), np.uint16)
    for map_id, first in enumerate(closure):
        table[map_id, : len(closure)] = [
            closure.index(tuple(second[state] for state in first)) for second in closure
        ]
    return closure, table


def _classify_code_points() -> np.ndarray:
    """Return the character kind of every code point.

    Unicode versions differ between libraries, so the tokenizers library takes precedence for characters
    that are newer than Python's Unicode database.
    """
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    kinds = np.full(len(characters), _MARK, np.uint8)
    for kind, pattern in ((_BLANK, r"\s+"), (_DIGIT, r"\p{N}+"), (_LETTER, r"\p{L}+")):
        matched = "".join(regex.findall(pattern, characters))
        unassigned = "".join(
            character
            for character in matched
            if unicodedata.category(character) == "Cn"
        )
        kinds[_code_points(matched)] = kind
        kinds[_code_points(Replace(Regex(pattern), "!").normalize_str(unassigned))] = (
            _MARK
        )
    for kind, members in (
        (_SPACE, " "),
        (_APOSTROPHE, "'"),
        (_STMD, "stmd"),
        (_RV, "rv"),
        (_E, "e"),
        (_L, "l"),
    ):
        kinds[_code_points(members)] = kind
    return kinds


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def compile_splitter(special_tokens: Collection[bytes]) -> PreTokenizer:
    """Build the pre-tokenizer. Each special token becomes its own piece and splits the surrounding text."""
    symbols = [(kind, starts_text) for starts_text in (False, True) for kind in _KINDS]
    transitions = np.array(
        [[_transition(state, *symbol) for state in _STATES] for symbol in symbols],
        np.uint8,
    )
    symbol_maps = list(map(tuple, transitions[:, :, 0].tolist()))
    maps, composition_table = _build_composition_table(symbol_maps)
    return PreTokenizer(
        special=re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or b"(?!)"
        ),
        kinds=_classify_code_points(),
        map_of_symbol=np.array(
            [maps.index(state_map) for state_map in symbol_maps], np.uint16
        ),
        composed=composition_table,
        reached=np.array([state_map[_CLOSED] for state_map in maps], np.uint8),
        cuts=transitions[:, :, 1].ravel(),
    )


@dataclass(frozen=True)
class PreTokenizer:
    """The transducer's lookup tables. An input symbol is a character kind plus a start-of-text flag.

    ``reached`` holds the state after a chunk, indexed by map id, and ``cuts`` the boundary flags by symbol and state.
    """

    special: re.Pattern
    kinds: np.ndarray
    map_of_symbol: np.ndarray
    composed: np.ndarray
    reached: np.ndarray
    cuts: np.ndarray

    def _scan(self, maps: np.ndarray) -> np.ndarray:
        """Compute the state map of every prefix in place: compose adjacent pairs, recurse, then fill in the rest."""
        if len(maps) > 1:
            maps[1::2] = self._scan(self.composed.take(maps[:-1:2] << 8 | maps[1::2]))
            maps[2::2] = self.composed.take(maps[1:-1:2] << 8 | maps[2::2])
        return maps

    def _special_spans(self, data: bytes, bounds: np.ndarray) -> np.ndarray:
        text_spans = pairwise(bounds.tolist()) if self.special.search(data) else ()
        spans = [
            match.span()
            for start, end in text_spans
            for match in self.special.finditer(data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split a batch of valid UTF-8 texts, returning the pieces as bytes and the piece count per text."""
        data, bounds = flatten_to_bytes(texts)
        special_spans = self._special_spans(data, bounds)
        # Append a sentinel character that starts a new text, to terminate the last piece.
        data += b"."
        char_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        symbols = self.kinds.take(_code_points(data.decode()))
        symbols[
            np.searchsorted(char_offsets, np.union1d(bounds, special_spans))
        ] += len(_KINDS)

        states = self.reached.take(self._scan(self.map_of_symbol.take(symbols)))
        flags = self.cuts.take(symbols * len(_STATES) + np.roll(states, 1))
        is_boundary = (flags & _CUT_HERE | np.roll(flags, -1) & _CUT_BEHIND) != 0
        for start, end in np.searchsorted(char_offsets, special_spans):
            is_boundary[start + 1 : end] = False
        offsets = char_offsets[np.flatnonzero(is_boundary)]
        return binary_array(data, offsets), np.diff(np.searchsorted(offsets, bounds))
