"""Text templates: sliding windows of words with numbers, names and units replaced by typed placeholders."""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskframe.functions.array_draws import splitmix64
from riskframe.llm.batches import offsets_to_row_indices
from riskframe.llm.words import RollingHash, WordBatch

LITERAL, NUMBER, UNIT, NAME = range(4)
WINDOW_SCHEMA = "hash long, position int, n_words int, start int, end int, kinds array<tinyint>, values array<long>"

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""
# Units of length, mass, volume, time, speed, currency and proportion. Treated as units only directly after a number.
UNIT_WORDS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers kilometre
    kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons tonne tonnes
    ml l liter liters litre litres cup cups pint pints quart quarts gallon gallons
    ms s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years mph kph
    cent cents dollar dollars euro euros yen yuan rupee rupees usd eur gbp percent degree degrees
"""
# Words that often start a sentence or question, and so are not treated as names when capitalised.
SENTENCE_OPENERS = """
    after all an and are as assume at before but by calculate can compute consider determine did do does during each
    every explain find for from given he her his how if in is it its let many most no of on she since so solve some
    suppose that the their then there these they this those to was we were what when where which while who why will
    with write you
"""


@cache
def _hash_words(word_list: str) -> pa.Array:
    return pa.array(WordBatch.of(pa.array([word_list])).hashes())


def _is_in_word_list(hashes: np.ndarray, word_list: str) -> np.ndarray:
    return pc.is_in(hashes, _hash_words(word_list)).to_numpy(zero_copy_only=False)


class TemplateBatch:
    """The canonical forms of a batch of texts, ignoring case and punctuation.

    A name is a capitalised word that is not a common sentence opener. Names cannot be detected in a copy with different
    casing, so every text has two forms: one with names as placeholders, and one with names as literals.
    """

    def __init__(self, texts: pa.Array):
        self._words = words = WordBatch.of(texts)
        self._values = words.hashes()
        self._rows = offsets_to_row_indices(words.bounds)
        self._left = words.bounds[1:][self._rows] - np.arange(len(self._rows))

        kinds = np.where(
            words.are_numbers() | _is_in_word_list(self._values, NUMBER_WORDS),
            NUMBER,
            LITERAL,
        ).astype(np.int8)
        after_number = np.flatnonzero((kinds == NUMBER) & (self._left > 1)) + 1
        kinds[
            after_number[_is_in_word_list(self._values[after_number], UNIT_WORDS)]
        ] = UNIT
        kinds_with_names = kinds.copy()
        capitalised = np.flatnonzero(words.are_capitalised() & (kinds == LITERAL))
        kinds_with_names[
            capitalised[~_is_in_word_list(self._values[capitalised], SENTENCE_OPENERS)]
        ] = NAME
        placeholders = splitmix64(np.arange(NAME + 1))
        self._forms = [
            (
                form,
                RollingHash(
                    np.where(form == LITERAL, self._values, placeholders[form])
                ),
            )
            for form in (kinds, kinds_with_names)
        ]

    def starts(self, width: int, whole_texts: bool = False) -> np.ndarray:
        """Return the start indices of all ``width``-word windows, or with ``whole_texts`` those that span a text."""
        if whole_texts:
            return self._words.bounds[:-1][np.diff(self._words.bounds) == width]
        return np.flatnonzero(self._left >= width)

    def windows(
        self, starts: np.ndarray, width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(word kinds, starts, hashes)`` per form, skipping windows unchanged from the previous form."""
        prev_hashes = None
        for kinds, rolling_hash in self._forms:
            hashes = rolling_hash.between(starts, starts + width)
            is_new = slice(None) if prev_hashes is None else hashes != prev_hashes
            yield kinds, starts[is_new], hashes[is_new]
            prev_hashes = hashes

    def describe(
        self, kinds: np.ndarray, starts: np.ndarray, hashes: np.ndarray, width: int
    ) -> list[pa.Array]:
        """Return the row index and ``WINDOW_SCHEMA`` columns of each window that is at least one third literals.

        The other windows are mostly lists of numbers or names, which would all match one another.
        """
        word_idx = starts[:, None] + np.arange(width)
        has_enough_literals = 3 * (kinds[word_idx] == LITERAL).sum(axis=1) >= width
        word_idx, words = word_idx[has_enough_literals], self._words
        rows = self._rows[word_idx[:, 0]]
        int_columns = (
            word_idx[:, 0] - words.bounds[rows],
            np.diff(words.bounds)[rows],
            words.starts[word_idx[:, 0]] - words.text_starts[rows],
            words.ends[word_idx[:, -1]] - words.text_starts[rows],
        )
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
        return [
            pa.array(rows),
            pa.array(hashes[has_enough_literals].view(np.int64)),
            *(pa.array(column, pa.int32()) for column in int_columns),
            *(
                pa.ListArray.from_arrays(offsets, array[word_idx].ravel())
                for array in (kinds, self._values.view(np.int64))
            ),
        ]
