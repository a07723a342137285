"""Encode batches of texts as token ids using a ``tokenizers`` definition."""

import json
from dataclasses import dataclass, field
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from riskframe.llm.batches import get_bytes_and_offsets

ID_TYPE = np.dtype("<u4")
# Cache size limit per Python worker. Arrow stores a word and its ids in a quarter of the memory a dict would need.
_MAX_REMEMBERED_BYTES = 28 << 20
_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
_MAX_CHUNKS = 64
_WORDS_PER_CALL = 512
_MAX_WHITESPACE_CODE_POINT = 0x3000
_SPACES = b" \t\n\r"
_PUNCTUATION = b"""!"#$%&'()*+,-./:;<=>?@"""


@cache
def _build_safe_split_table() -> np.ndarray:
    """Build a lookup table of split points that no token can span, indexed by the two previous bytes and the next.

    A split is safe at whitespace after non-whitespace, and at ASCII punctuation after a one- or two-byte letter.
    """
    is_safe = np.zeros((256, 256, 256), bool)
    is_safe[..., list(_SPACES)] = True
    for character in map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1)):
        *leading_bytes, last_byte = character.encode()
        is_safe_after = is_safe[
            leading_bytes[-1] if leading_bytes else slice(None), last_byte
        ]
        if character.isspace():
            is_safe_after[...] = False
        elif character.isalpha() and len(leading_bytes) < 2:
            is_safe_after[..., list(_PUNCTUATION)] = True
    return is_safe


@dataclass
class TextEncoder:
    """Encodes like ``Tokenizer.encode``, but adds no special tokens and treats any in the input as ordinary text.

    A byte-level tokenizer never merges a word with the whitespace or punctuation after it. Texts are split there, and
    each worker encodes a word once and caches its ids, which is many times faster. Other tokenizers get whole texts.
    """

    definition: str
    _remembered: pa.Table = field(default_factory=_CACHE_SCHEMA.empty_table, repr=False)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _splits_at_spaces(self) -> bool:
        config = json.loads(self.definition)
        expected = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
        is_plain = not config["normalizer"] and all(
            token["special"] for token in config["added_tokens"]
        )
        return is_plain and expected.items() <= (config["pre_tokenizer"] or {}).items()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._splits_at_spaces:
            words, text_bounds = _pretokenize(texts)
            dict_array = words.dictionary_encode()
            encoded = self._encode_words(dict_array.dictionary.cast(pa.string())).take(
                dict_array.indices
            )
        else:
            text_ids = (
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            )
            encoded = pa.array(
                [np.array(ids, ID_TYPE).tobytes() for ids in text_ids], pa.binary()
            )
            text_bounds = slice(None)
        data, offsets = get_bytes_and_offsets(encoded)
        return data.view(ID_TYPE), offsets[text_bounds] // ID_TYPE.itemsize

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each of the distinct ``words``, tokenizing only the cache misses."""
        indices = pc.index_in(self._remembered["word"], words)
        hits = indices.drop_null().to_numpy()
        cached_ids = self._remembered["ids"].filter(indices.is_valid())
        misses = np.delete(np.arange(len(words)), hits)
        new = words.take(misses)
        chunks = (
            self._tokenize(new.slice(start, _WORDS_PER_CALL))
            for start in range(0, len(new), _WORDS_PER_CALL)
        )
        new_ids = pa.chunked_array(list(chunks), pa.binary()).combine_chunks()
        self._remember(pa.table([new, new_ids], schema=_CACHE_SCHEMA))
        ids = pa.concat_arrays([*cached_ids.chunks, new_ids]).cast(pa.large_binary())
        return ids.take(np.append(hits, misses).argsort())

    def _tokenize(self, words: pa.Array) -> pa.Array:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = ID_TYPE.itemsize * np.searchsorted(
            encoding.word_ids, np.arange(len(words) + 1)
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.array(encoding.ids, ID_TYPE)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers).cast(
            pa.binary()
        )

    def _remember(self, new: pa.Table) -> None:
        has_capacity = self._remembered.nbytes + new.nbytes <= _MAX_REMEMBERED_BYTES
        self._remembered = (
            pa.concat_tables([self._remembered, new]) if has_capacity else new
        )
        if self._remembered["word"].num_chunks > _MAX_CHUNKS:
            self._remembered = self._remembered.combine_chunks()


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at the safe split points, returning the words and the offsets that delimit each text."""
    data, offsets = get_bytes_and_offsets(texts)
    candidates = np.flatnonzero(data[2:] <= max(_PUNCTUATION)) + 2
    is_split = np.zeros(len(data) + 1, bool)
    is_split[candidates] = _build_safe_split_table()[
        data[candidates - 2], data[candidates - 1], data[candidates]
    ]
    is_split[offsets] = True
    split_points = np.flatnonzero(is_split)
    words = pa.LargeStringArray.from_buffers(
        len(split_points) - 1, pa.py_buffer(split_points), pa.py_buffer(data)
    )
    return words, split_points.searchsorted(offsets)
