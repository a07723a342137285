"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Only the length histogram is collected to the driver. The resulting packing plan has a few rows per length, and each
piece is assigned a slot by its rank among pieces of the same length.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import flat_map_texts, offsets_to_row_indices
from riskframe.llm.documents import text_or_empty, unique_column_name
from riskframe.llm.patterns import PackingPattern, plan_sequences
from riskframe.llm.tokenizing import ID_TYPE, TextEncoder
from riskframe.operators.joins import broadcast_if_small
from riskframe.operators.ranking import add_row_numbers
from riskframe.sources.scratch import materialize
from riskframe.sources.tables import create_local_df

# Each distinct word is looked up once per slice, so larger slices save more lookups.
_SLICE_BYTES = 4 << 20
_RUN_SCHEMA = "length long, times long, first_sequence long, first_offset long, first_rank long, end_rank long"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and return ``(doc_id, piece, start, length, ids)`` without a shuffle.

    ``ids`` holds little-endian uint32 token ids. Any document longer than ``capacity`` is split into pieces of exactly
    ``capacity`` tokens, with any remainder in the first piece. A null or empty text yields only ``end_id``. Every row
    is processed, so null and duplicate document ids pass through unchanged. An empty input yields an empty result.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    texts = docs.select(
        F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    split_batch = partial(
        _tokenize_and_split_batch,
        TextEncoder(Path(tokenizer_path).read_text("utf-8")),
        capacity,
        end_id,
    )
    return flat_map_texts(
        texts,
        split_batch,
        "piece int, start long, length long, ids binary",
        _SLICE_BYTES,
    )


def _tokenize_and_split_batch(
    encoder: TextEncoder, capacity: int, end_id: int, texts: pa.Array
) -> tuple[np.ndarray, list]:
    token_ids, token_offsets = encoder.encode(texts)
    token_ids = np.insert(token_ids, token_offsets[1:], end_id)
    doc_lengths = np.diff(token_offsets) + 1
    piece_offsets = np.append(0, (-(-doc_lengths // capacity)).cumsum())
    row_indices = offsets_to_row_indices(piece_offsets)
    piece_indices = np.arange(len(row_indices)) - piece_offsets[row_indices]
    ends = ((doc_lengths - 1) % capacity + 1)[row_indices] + capacity * piece_indices
    lengths = np.minimum(ends, capacity)
    byte_offsets = pa.py_buffer(np.append(0, lengths.cumsum()) * ID_TYPE.itemsize)
    packed = pa.Array.from_buffers(
        pa.large_binary(),
        len(row_indices),
        [None, byte_offsets, pa.py_buffer(token_ids)],
    )
    return row_indices, [
        piece_indices.astype(np.int32),
        ends - lengths,
        lengths,
        packed.cast(pa.binary()),
    ]


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each ``(doc_id, piece, length)`` row a ``sequence_id`` and ``offset``, aiming for the fewest sequences.

    Existing columns with those two names are replaced, and all others are preserved. Sequences are numbered from 0 and
    have no gaps. Pieces of equal length are assigned in ``doc_id`` and ``piece`` order, nulls first, and duplicate rows
    each get their own slot. Rows whose length is null or outside 1 to ``capacity`` cannot be packed and get nulls. An
    empty input yields an empty result.
    """
    row_id_col = unique_column_name(pieces, "row")
    indexed = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    packable = indexed.filter(F.col("length").between(1, capacity)).select(
        "length", "doc_id", "piece", row_id_col
    )
    plan = plan_sequences(dict(packable.groupBy("length").count().collect()), capacity)

    runs = broadcast_if_small(
        create_local_df(pieces.sparkSession, _iter_pattern_runs(plan), _RUN_SCHEMA)
    )
    ranked = add_row_numbers(packable, packable.columns, "rank", start=0).join(
        runs, "length"
    )
    assignments = ranked.filter("first_rank <= rank AND rank < end_rank").selectExpr(
        row_id_col,
        "first_sequence + (rank - first_rank) div times AS sequence_id",
        "first_offset + (rank - first_rank) % times * length AS offset",
    )
    return indexed.join(assignments, row_id_col, "left").drop(row_id_col)


def _iter_pattern_runs(plan: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield each run of each pattern with its assigned rank range, where all pieces are ranked by length."""
    runs, first_sequence, rank = [], 0, 0
    for pattern in plan:
        offset = 0
        for length, times in pattern.runs:
            runs.append(
                (length, times, first_sequence, offset, times * pattern.repeats)
            )
            offset += length * times
        first_sequence += pattern.repeats
    for *run, n_slots in sorted(runs):
        yield *run, rank, rank + n_slots
        rank += n_slots


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and its ordered ``pieces`` for attention masks."""
    piece = F.struct("offset", "length", "doc_id", "piece")
    return packed_pieces.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
