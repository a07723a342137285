"""Near-duplicate document detection using SimHash (Charikar, 2002) and pigeonring filtering."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.batches import slice_by_size, configure_arrow_batch_size
from riskframe.llm.components import with_component_ids
from riskframe.llm.documents import (
    ascii_lower,
    document_key,
    text_or_empty,
    unique_column_name,
)
from riskframe.llm.pigeonring import find_hamming_edges
from riskframe.operators.joins import broadcast_if_small
from riskframe.session import ship_package
from riskframe.sources.scratch import materialize, working_tables

# JVM regexes treat only the space and the characters from tab to carriage return as whitespace.
_WORD_PATTERN = r"\S+"
_HASHES_PER_SLICE = 1 << 17
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row, connecting fingerprints within ``max_distance`` bits.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A fingerprint bit is set if it is set in more
    than half of the XXH64 shingle hashes; a tie gives 0. A text with fewer than ``shingle_words`` words forms a single
    shingle. A null or blank text has fingerprint 0 and is clustered like any other. Texts are never truncated.
    ``component_id`` is the minimum id in the connected component, and is null only if all its ids are null. Duplicate
    rows are preserved, and empty input gives empty output. Fingerprints are deduplicated before the search.
    """
    clustered = _assign_components(docs, shingle_words, max_distance, id_col, text_col)
    return clustered.select(
        F.col("id").alias("doc_id"), F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row with the minimum id per :func:`cluster_by_simhash` cluster, preserving all columns."""
    clustered = _assign_components(docs, shingle_words, max_distance, id_col, text_col)
    key_col = unique_column_name(docs, "document")
    has_min_id = F.col("id").eqNullSafe(F.col("component_id"))
    min_id_counts = (
        clustered.filter(has_min_id).groupBy("root", "id", "text_hash").count()
    )
    # Break ties by text hash. Rows share their cluster's minimum id only when ids are duplicated or null.
    candidates = min_id_counts.withColumn(
        "is_kept",
        F.col("text_hash") == F.min("text_hash").over(Window.partitionBy("root")),
    )
    duplicates = clustered.filter(~has_min_id).select(
        "id", "text_hash", F.lit(False).alias("is_kept")
    )
    affected_keys = materialize(
        duplicates.union(
            candidates.filter("count > 1 OR NOT is_kept").select(duplicates.columns)
        )
    )

    def join_docs(keys: DataFrame, how: str) -> DataFrame:
        join_keys = broadcast_if_small(keys).select(
            F.struct("id", "text_hash").alias(key_col)
        )
        return docs.withColumn(key_col, document_key(id_col, text_col)).join(
            join_keys, key_col, how
        )

    deduplicated = join_docs(affected_keys.filter("is_kept"), "inner").dropDuplicates(
        [key_col]
    )
    return join_docs(affected_keys, "left_anti").union(deduplicated).drop(key_col)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    ship_package(docs.sparkSession)
    configure_arrow_batch_size(docs.sparkSession)
    words = F.regexp_extract_all(
        ascii_lower(text_or_empty(text_col)), F.lit(_WORD_PATTERN), 0
    )
    fingerprint = F.arrow_udf(_compute_fingerprints, "long")(
        _shingle_hashes(F.col("words"), shingle_words)
    )
    tokenized = docs.select(
        document_key(id_col, text_col).alias("key"), words.alias("words")
    )
    fingerprints = materialize(
        tokenized.select("key.id", "key.text_hash", fingerprint.alias("node"))
    )
    with working_tables(docs.sparkSession) as store:
        edges = find_hamming_edges(
            fingerprints.select(F.col("node").alias("fingerprint")), max_distance, store
        )
        return with_component_ids(fingerprints, edges)


def _shingle_hashes(words: Column, width: int) -> Column:
    """Hash each ``width``-word shingle with Spark's ``xxhash64``, which is XXH64 of the UTF-8 bytes with seed 42."""

    def hash_shingle(start: Column) -> Column:
        # Avoid slicing: it allocates several temporary objects per shingle, which makes the JVM grow its heap.
        return F.xxhash64(
            F.concat_ws(" ", *(F.get(words, start + offset) for offset in range(width)))
        )

    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))
    return F.when(F.size(words) > 0, F.transform(starts, hash_shingle)).otherwise(
        F.array()
    )


def _compute_fingerprints(shingles: pa.Array) -> pa.Array:
    """Compute each text's SimHash, deriving the bit counts from per-byte histograms of its shingle hashes."""
    sizes = shingles.value_lengths().to_numpy()
    fingerprints = np.zeros((len(shingles), 8), np.uint8)
    for row_slice in slice_by_size(sizes + 256, _HASHES_PER_SLICE):
        hash_bytes = (
            shingles[row_slice].flatten().to_numpy().view(np.uint8).reshape(-1, 8)
        )
        n_rows = len(sizes[row_slice])
        bin_offsets = np.repeat(256 * np.arange(n_rows), sizes[row_slice])
        for i in range(8):
            bit_counts = (
                np.bincount(
                    bin_offsets + hash_bytes[:, i], minlength=256 * n_rows
                ).reshape(n_rows, 256)
                @ _BYTE_TO_BITS
            )
            fingerprints[row_slice, i] = np.packbits(
                2 * bit_counts > sizes[row_slice, None], axis=1, bitorder="little"
            )[:, 0]
    return pa.array(fingerprints.view(np.int64).ravel())
