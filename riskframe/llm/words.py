"""Vectorised word segmentation and hashing for batches of texts in any Unicode script."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from riskframe.functions.array_draws import splitmix64

_OTHER, _LETTER, _DIGIT, _IDEOGRAPH = range(4)
_KIND_PATTERNS = {
    _LETTER: r"[\p{L}\p{M}]+",
    _DIGIT: r"\p{Nd}+",
    _IDEOGRAPH: r"[\p{Han}\p{Hiragana}\p{Katakana}]+",
}
# Any odd number works as the base of the polynomial hash, since it is invertible modulo 2**64.
_HASH_BASE = 0xD6E8FEB86659FD93
_POWERS_PER_RUN = 1 << 10


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables mapping each code point to its character class and its lowercase form."""
    lowercase = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = lowercase.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
    char_classes = np.full(len(characters), _OTHER, np.uint8)
    for char_class, pattern in _KIND_PATTERNS.items():
        for match in regex.finditer(pattern, characters):
            char_classes[match.start() : match.end()] = char_class
    for upper_match in regex.finditer(r"[\p{Lu}\p{Lt}]", characters):
        lowercase[upper_match.start()] = ord(upper_match[0].lower()[0])
    return char_classes, lowercase


def _powers(base: int, count: int) -> np.ndarray:
    """Compute the first ``count`` powers as an outer product, which is cheap enough that workers need not cache it."""
    low = np.full(_POWERS_PER_RUN, base, np.uint64).cumprod()
    high = low[-1] ** np.arange(count // _POWERS_PER_RUN + 1, dtype=np.uint64)
    return np.outer(high, low).ravel()[:count]


class RollingHash:
    """Hashes any slice of a sequence in constant time. Equal slices have equal hashes regardless of position."""

    def __init__(self, values: np.ndarray):
        self._inverses = _powers(pow(_HASH_BASE, -1, 2**64), len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_HASH_BASE, len(values)), out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return splitmix64(
            (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        )


@dataclass(frozen=True)
class WordBatch:
    """Word spans for a batch of texts.

    A word is a run of letters, a number such as ``1,250.5`` or a single ideograph. Other characters are delimiters.

    The words of text ``i`` are those from ``bounds[i]`` up to ``bounds[i + 1]``. ``starts`` and ``ends`` are code
    point offsets into the whole batch, in which that text begins at ``text_starts[i]``.
    """

    characters: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        characters = np.frombuffer(
            " ".join(["", *texts.to_pylist(), ""]).encode("utf-32-le"), "<u4"
        )
        char_classes = _build_character_tables()[0].take(characters)
        between_digits = (
            np.flatnonzero((char_classes[:-2] == _DIGIT) & (char_classes[2:] == _DIGIT))
            + 1
        )
        char_classes[
            between_digits[np.isin(characters[between_digits], [ord("."), ord(",")])]
        ] = _DIGIT

        boundaries = (
            np.flatnonzero(
                (char_classes[1:] != char_classes[:-1])
                | (char_classes[1:] == _IDEOGRAPH)
            )
            + 1
        )
        is_word_start = char_classes[boundaries[:-1]] != _OTHER
        starts = boundaries[:-1][is_word_start]
        ends = boundaries[1:][is_word_start]
        text_starts = np.append(1, pc.utf8_length(texts).to_numpy() + 1).cumsum()
        return cls(
            characters, text_starts, starts, ends, starts.searchsorted(text_starts)
        )

    @cached_property
    def _lowered(self) -> RollingHash:
        return RollingHash(_build_character_tables()[1].take(self.characters))

    def hashes(self, letters: int | None = None) -> np.ndarray:
        """Return an unsigned hash of each lowercased word, or of its first ``letters`` characters if given."""
        ends = (
            self.ends
            if letters is None
            else np.minimum(self.ends, self.starts + letters)
        )
        return self._lowered.between(self.starts, ends)

    def are_numbers(self) -> np.ndarray:
        return _build_character_tables()[0][self.characters[self.starts]] == _DIGIT

    def are_capitalised(self) -> np.ndarray:
        """Return a mask of the words that start with an uppercase letter and do not end with one."""
        lowercase = _build_character_tables()[1]
        first = self.characters[self.starts]
        last = self.characters[self.ends - 1]
        return (lowercase[first] != first) & (lowercase[last] == last)
