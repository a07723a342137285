"""Feature engineering: convert cleaned loans into numeric model inputs."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskframe.functions.numeric import count_true
from riskframe.operators.auc import exact_auc, n_pairs
from riskframe.operators.encoding import CategoryEncoder
from riskframe.operators.impute import fill_missing_numbers
from riskframe.operators.order_statistics import medians
from riskframe.operators.reshape import unpivot_numeric
from riskframe.schema import (
    FLAG_COLUMNS,
    KEY_COLUMNS,
    columns_of_type,
    present_columns,
    require_columns,
)
from riskframe.session import run_concurrently
from riskframe.sources.scratch import materialize
from riskframe.sources.tables import create_local_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Encoding:
    """Category codes and numeric imputation medians fitted on historical loans."""

    codes: CategoryEncoder
    medians: Mapping[str, float | None]

    @classmethod
    def learn(cls, loans: DataFrame, features: Sequence[str]) -> Encoding:
        categorical_columns = [
            name for name in features if name not in columns_of_type(loans, NumericType)
        ]
        jobs = [
            lambda: CategoryEncoder.learn(loans, categorical_columns),
            lambda: medians(loans, _numeric_columns_to_impute(loans, features)),
        ]
        return cls(*run_concurrently(loans.sparkSession, jobs))

    def apply(self, loans: DataFrame) -> DataFrame:
        return fill_missing_numbers(
            self.codes.encode(loans, get_key_columns(loans)), self.medians
        )

    def count_unseen(self) -> Column:
        """Count the categorical values in each encoded row that were not seen during fitting."""
        return count_true(
            F.col(name) == self.codes.unseen_code(name) for name in self.codes.spans
        )

    def save(self, folder: str) -> None:
        self.codes.table.write.parquet(f"{folder}/codes")
        columns = [(name, True, None) for name in self.codes.spans]
        columns += [(name, False, median) for name, median in self.medians.items()]
        schema = "column_name string, is_coded boolean, median double"
        create_local_df(self.codes.table.sparkSession, columns, schema).coalesce(
            1
        ).write.parquet(f"{folder}/columns")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Encoding:
        columns = spark.read.parquet(f"{folder}/columns").collect()
        encoded_columns = [column.column_name for column in columns if column.is_coded]
        encoder = CategoryEncoder.from_table(
            spark.read.parquet(f"{folder}/codes"), encoded_columns
        )
        return cls(
            encoder,
            {
                column.column_name: column.median
                for column in columns
                if not column.is_coded
            },
        )


def _numeric_columns_to_impute(loans: DataFrame, features: Sequence[str]) -> list[str]:
    return [
        name
        for name in features
        if name in columns_of_type(loans, NumericType) and name not in FLAG_COLUMNS
    ]


class MissingValueCounts(NamedTuple):
    """Counts of null, NaN and non-missing values in a numeric column."""

    n_null: int
    n_nan: int
    n_values: int

    @property
    def n_filled(self) -> int:
        return self.n_null + self.n_nan if self.n_values else 0


@dataclass(frozen=True)
class TrainingMatrix:
    """Encoded loans with a ``label`` column.

    ``features`` lists the model inputs in order. ``gaps`` holds counts for the features that had missing values.
    """

    rows: DataFrame
    features: Sequence[str]
    encoding: Encoding
    gaps: Mapping[str, MissingValueCounts]

    def vectors(self) -> DataFrame:
        """Assemble the feature columns into one MLlib vector, with the feature names in its metadata."""
        assembler = VectorAssembler(
            inputCols=list(self.features), outputCol="features", handleInvalid="keep"
        )
        return assembler.transform(self.rows).drop(*self.features)

    def imputed_columns(self) -> DataFrame:
        """Return the columns that had missing values, with the median used to impute each."""
        rows = [
            (name, *counts, self.encoding.medians[name], counts.n_filled)
            for name, counts in self.gaps.items()
        ]
        schema = "column_name string, n_null long, n_nan long, n_values long, median_value double, n_filled long"
        return create_local_df(self.rows.sparkSession, rows, schema)


def get_key_columns(loans: DataFrame) -> list[str]:
    """Return the columns that identify a row. Without an ``id``, use every column except the target."""
    if "id" in loans.columns:
        return present_columns(loans, KEY_COLUMNS)
    return [name for name in loans.columns if name not in ("defaulted", "label")]


def with_label(loans: DataFrame) -> DataFrame:
    """Rename ``defaulted`` to ``label`` and make it the last column."""
    require_columns(loans, ["defaulted"])
    return loans.withColumn("label", F.col("defaulted")).drop("defaulted")


def prepare(
    cleaned: DataFrame, exclude: Sequence[str] = KEY_COLUMNS, is_stored: bool = False
) -> TrainingMatrix:
    """Encode categorical columns and impute the remaining missing values.

    Every column except the target and ``exclude`` is a feature. The input is scanned several times, so it is first
    materialized to scratch storage unless ``is_stored`` is true.
    """
    labelled = with_label(cleaned) if is_stored else materialize(with_label(cleaned))
    features = [name for name in labelled.columns if name not in (*exclude, "label")]
    jobs = [
        lambda: _validate_labels_and_count_missing(
            labelled, _numeric_columns_to_impute(labelled, features)
        ),
        lambda: Encoding.learn(labelled, features),
    ]
    missing_counts, encoding = run_concurrently(cleaned.sparkSession, jobs)
    for name, counts in missing_counts.items():
        log.info(
            "filled %d gaps in %s with its median, %s",
            counts.n_filled,
            name,
            encoding.medians[name],
        )
    encoded = encoding.apply(labelled).withColumn("label", F.col("label").cast("int"))
    return TrainingMatrix(encoded, features, encoding, missing_counts)


def _validate_labels_and_count_missing(
    labelled: DataFrame, numeric_columns: Sequence[str]
) -> dict[str, MissingValueCounts]:
    """Validate that labels are binary and count missing values per column in a single aggregation."""
    is_binary = F.col("label").try_cast("double").isin(0.0, 1.0)
    count_exprs = (
        F.array(F.count_if(F.isnull(name)), F.count_if(F.isnan(name)))
        for name in numeric_columns
    )
    n_rows, n_binary, *missing_counts = labelled.agg(
        F.count("*"), F.count_if(is_binary), *count_exprs
    ).first()
    if n_binary < n_rows:
        raise ValueError(
            f"defaulted must be 0 or 1, but {n_rows - n_binary} rows hold something else"
        )
    return {
        name: MissingValueCounts(*counts, n_rows - sum(counts))
        for name, counts in zip(numeric_columns, missing_counts, strict=True)
        if any(counts)
    }


def rank_features_by_auc(matrix: TrainingMatrix) -> DataFrame:
    """Rank features by univariate AUC regardless of direction, using ``max(AUC, 1 - AUC)``."""
    values = unpivot_numeric(matrix.rows, matrix.features, ["label"]).toDF(
        "label", "feature", "score"
    )
    # Use integer counts so that a feature and its negation tie exactly.
    points = F.col("points")
    max_points = n_pairs() * 2
    strength = F.try_divide(
        F.greatest(points, max_points - points).cast("double"),
        max_points.cast("double"),
    )
    rows = {name: (name, None, None) for name in matrix.features}
    rows |= {
        row.feature: row
        for row in exact_auc(values, ["feature"])
        .select("feature", "auc", strength)
        .collect()
    }
    sorted_rows = sorted(rows.values(), key=lambda row: (-(row[2] or 0), row[0]))
    ranked = [(*row, rank) for rank, row in enumerate(sorted_rows, start=1)]
    return create_local_df(
        values.sparkSession,
        ranked,
        "feature string, auc double, strength double, strength_rank int",
    )
