"""Detection of rows with identical content under different keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.joins import lookup_join
from riskframe.sources.scratch import checkpoint


def find_cross_key_duplicates(
    df: DataFrame, content_cols: Sequence[str], key: str, id_col: str
) -> DataFrame:
    """Return rows whose ``content_cols`` values also occur under another ``key``. Null equals null and NaN equals NaN.

    Adds ``first_id``, ``n_rows`` and ``n_keys`` for each row's duplicate group. Groups are aggregated and never
    collected, so they can be arbitrarily large.
    """
    per_key_df = df.groupBy(*content_cols, key).agg(
        F.min(id_col).alias("first_id"), F.count("*").alias("n_rows")
    )
    groups_df = per_key_df.groupBy(*content_cols).agg(
        F.min("first_id").alias("first_id"),
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_keys"),
    )
    return lookup_join(
        df,
        checkpoint(groups_df.filter(F.col("n_keys") > 1)),
        content_cols,
        [id_col],
        "inner",
    )
