"""Prediction by partial matching with escape method C and exclusion (Cleary and Witten, 1984; Moffat, 1990).

An n-gram is a byte and its preceding context, packed into an integer with the most recent byte in the lowest bits.
Symbols are nine bits wide to leave room for a start-of-text padding symbol.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from riskframe.llm.batches import get_bytes_and_offsets

MAX_ORDER = 6
_SYMBOL_BITS = 9
_BYTES_PER_BLOCK = 1 << 21
_N_BYTES = _BEFORE_TEXT = 256


def iter_byte_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of ``(n-grams, text offsets)``, with one n-gram per byte and ``order`` bytes of context each."""
    data, offsets = get_bytes_and_offsets(texts)
    for start in range(0, len(data) + 1, _BYTES_PER_BLOCK):
        overlap = min(start, order)
        block = data[start - overlap : start + _BYTES_PER_BLOCK]
        local_offsets = offsets - (start - overlap)
        ngrams = block.astype(np.int64)
        text_starts = local_offsets[(local_offsets >= 0) & (local_offsets < len(block))]
        for depth in range(1, order + 1):
            ngrams = np.roll(ngrams, 1)
            ngrams[text_starts] = sum(
                _BEFORE_TEXT << (_SYMBOL_BITS * position) for position in range(depth)
            )
            ngrams <<= _SYMBOL_BITS
            ngrams |= block
        yield ngrams[overlap:], local_offsets.clip(overlap, len(block)) - overlap


def _truncate_ngrams(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & ((1 << (_SYMBOL_BITS * (order + 1))) - 1)


class _Level(NamedTuple):
    """One level of the context tree: code lengths in bits for each observed n-gram and each context's escape."""

    grams: pd.Index
    gram_bits: np.ndarray
    contexts: pd.Index
    escape_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """An immutable PPM model of one language, with one level per context length, starting at 0."""

    levels: list[_Level]

    @classmethod
    def from_counts(
        cls, ngrams: np.ndarray, counts: np.ndarray, order: int
    ) -> ContextTree:
        """Build a context tree from n-gram counts.

        A context with ``n`` observations of ``d`` distinct bytes has escape probability ``d / (n + d)``. After an
        escape, those bytes are excluded from the lower-order context. This rescales the remaining probabilities by a
        constant factor, which is included in the escape cost.
        """
        levels, prev_probs = [], None
        for depth in range(order + 1):
            level_ngrams, ngram_idx = np.unique(
                _truncate_ngrams(ngrams, depth), return_inverse=True
            )
            contexts, context_idx, n_distinct = np.unique(
                level_ngrams >> _SYMBOL_BITS, return_inverse=True, return_counts=True
            )
            level_counts = np.bincount(ngram_idx, counts)
            totals = np.bincount(context_idx, level_counts) + n_distinct
            if depth:
                excluded_probs = prev_probs[
                    levels[-1].grams.searchsorted(
                        _truncate_ngrams(level_ngrams, depth - 1)
                    )
                ]
                remaining_mass = 1 - np.bincount(context_idx, excluded_probs)
            else:
                remaining_mass = 1 - n_distinct / _N_BYTES
            prev_probs = level_counts / totals[context_idx]
            escape_bits = -np.log2(n_distinct / totals / remaining_mass)
            levels.append(
                _Level(
                    pd.Index(level_ngrams),
                    -np.log2(prev_probs),
                    pd.Index(contexts),
                    escape_bits,
                )
            )
        return cls(levels)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escapes to shorter contexts."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self.levels))):
            level_ngrams = _truncate_ngrams(ngrams[pending], depth)
            ngram_idx = level.grams.get_indexer(level_ngrams)
            is_known = ngram_idx >= 0
            bits[pending[is_known]] += level.gram_bits[ngram_idx[is_known]]
            pending = pending[~is_known]
            context_idx = level.contexts.get_indexer(
                level_ngrams[~is_known] >> _SYMBOL_BITS
            )
            bits[pending] += np.where(
                context_idx >= 0, level.escape_bits[context_idx], 0
            )
        bits[pending] += np.log2(_N_BYTES)
        return bits
