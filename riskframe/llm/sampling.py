"""Size-limited sampling of whole texts for training classifiers."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.draws import DEFAULT_SEED, uniform
from riskframe.sources.tables import create_local_df

MAX_CLASSES = 1000
_BUCKETS_PER_HALVING = 16
_ROW_OVERHEAD_BYTES = 16


def balanced_sample(
    labelled: DataFrame, sample_bytes: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample at most ``sample_bytes`` of the ``(label, text)`` rows, with an equal byte budget per label.

    Texts are hashed into buckets of geometrically decreasing size, so some buckets fit however large the table is.
    Bucket sizes are computed over all rows, and buckets are selected from least to most probable if they fit the
    remaining budget. The sample therefore depends only on the texts and labels, and no text is shuffled. A text that,
    together with its duplicates, exceeds its label's budget is never selected. Neither column may be null.
    """
    bucketed = labelled.withColumn(
        "band",
        F.floor(F.log2(1 - uniform(["text"], seed, "sample")) * _BUCKETS_PER_HALVING),
    )
    sizes = bucketed.groupBy("label", "band").agg(
        F.sum(F.octet_length("text") + _ROW_OVERHEAD_BYTES).alias("size")
    )
    label_buckets = (
        sizes.groupBy("label")
        .agg(F.collect_list(F.struct("band", "size")))
        .take(MAX_CLASSES + 1)
    )
    if len(label_buckets) > MAX_CLASSES:
        raise ValueError(f"the rows have more than {MAX_CLASSES} different labels")

    selected, used_bytes = [], Counter()
    for label, buckets in label_buckets:
        for bucket, size in sorted(buckets):
            if used_bytes[label] + size <= sample_bytes / len(label_buckets):
                used_bytes[label] += size
                selected.append((label, bucket))
    selected_df = create_local_df(
        labelled.sparkSession, selected, sizes.drop("size").schema
    )
    return bucketed.join(F.broadcast(selected_df), ["label", "band"], "left_semi").drop(
        "band"
    )
