import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators.encoding import CategoryEncoder
from riskframe.operators.splitting import TEST_FOLD, assign_folds, allocate_test_counts
from riskframe.plans.features import prepare
from riskframe.plans.training import Split
from riskframe.queries import features
from riskframe.sources.tables import create_local_df
from tests.helpers import column


def make_labelled_df(spark, n_negative, n_positive):
    return spark.range(n_negative + n_positive).withColumn(
        "label", (F.col("id") < n_positive).cast("int")
    )


def test_category_encoder_orders_by_code_point_and_treats_null_as_none_string(spark):
    train_df = create_local_df(
        spark,
        enumerate(["b", None, "B", "a", "None", "🚗", "Ｙ"]),
        "id int, text string",
    )
    encoder = CategoryEncoder.learn(train_df, ["text"])
    assert column(encoder.encode(train_df, ["id"]), "text") == [3, 1, 0, 2, 1, 5, 4]
    new_df = create_local_df(spark, enumerate(["a", "a ", None]), "id int, text string")
    assert column(encoder.encode(new_df, ["id"]), "text") == [2, 6, 1]


def test_all_columns_except_keys_and_label_become_named_features(spark):
    rows = [(1, "A", 0, "x", 1.0), (2, "B", 1, None, math.nan), (3, "C", 0, "x", 4.0)]
    matrix = prepare(
        create_local_df(
            spark,
            rows,
            "id long, loan_id string, defaulted int, branch string, age double",
        )
    )
    vectors_df = matrix.vectors()
    assert matrix.features == ["branch", "age"]
    assert [vector.toArray().tolist() for vector in column(vectors_df, "features")] == [
        [1, 1],
        [0, 2.5],
        [1, 4],
    ]
    attrs = vectors_df.schema["features"].metadata["ml_attr"]["attrs"]["numeric"]
    assert [attr["name"] for attr in attrs] == matrix.features


def test_split_uses_row_content_when_ids_are_missing(spark):
    id_col = F.col("id")
    columns = {
        "loan_id": F.lit(None).cast("string"),
        "age": id_col,
        "is_new": id_col > 5,
        "defaulted": id_col % 2,
    }
    split = Split.of(prepare(spark.range(50).withColumns(columns).drop("id")))
    assert split.test.count() == 10
    assert column(split.rows, "is_new", "age") == [0] * 6 + [1] * 44


@pytest.mark.parametrize("label", [None, 2.0, 0.5])
def test_non_binary_label_raises(spark, label):
    with pytest.raises(ValueError, match="must be 0 or 1"):
        prepare(
            create_local_df(
                spark,
                [(1, 1.0, 0.0), (2, 1.0, label)],
                "id long, age double, defaulted double",
            )
        )


def test_missing_label_column_raises(spark):
    with pytest.raises(ValueError, match="defaulted"):
        prepare(spark.range(1))


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ((90, 10), (18, 2)),
        ((14, 1), (3, 0)),
        ((5, 6), (1, 2)),
        ((1, 1), (1, 0)),
        ((10**15, 10**14 + 1), (2 * 10**14 + 1, 2 * 10**13)),
    ],
)
def test_held_out_counts_are_allocated_by_largest_remainder(counts, expected):
    assert allocate_test_counts(dict(enumerate(counts)), 0.2) == dict(
        enumerate(expected)
    )


@pytest.mark.parametrize("counts", [(90, 10), (7, 2), (0, 3), (1, 0), (0, 0)])
def test_split_and_fold_sizes_are_exact(spark, counts):
    sizes = Counter(
        assign_folds(make_labelled_df(spark, *counts), ["id"], 5, 0.2)
        .select("label", "fold")
        .collect()
    )
    assert sizes.total() == sum(counts)
    assert sizes[0, TEST_FOLD] + sizes[1, TEST_FOLD] == math.ceil(sum(counts) / 5)
    for label in (0, 1):
        fold_sizes = [sizes[label, fold] for fold in range(5)]
        assert max(fold_sizes) - min(fold_sizes) <= 1
        assert sum(fold_sizes) + sizes[label, TEST_FOLD] == counts[label]


def test_split_depends_only_on_seed(spark):
    def get_test_ids(df, n_folds=1, seed=42):
        return column(
            assign_folds(df, ["id"], n_folds, 0.2, seed).where(
                F.col("fold") == TEST_FOLD
            ),
            "id",
        )

    df = make_labelled_df(spark, 900, 100)
    assert (
        get_test_ids(df)
        == get_test_ids(df.orderBy(F.desc("id")).repartition(3), n_folds=5)
        != get_test_ids(df, seed=1)
    )


def test_stratified_split_is_random_and_preserves_label_ratio(spark, medium_dir):
    split_pdf = features.stratified_split(spark, medium_dir).toArrow().to_pandas()
    is_test = split_pdf["subset"] == "test"
    n_test = math.ceil(len(split_pdf) / 5)
    assert is_test.sum() == n_test
    assert (
        abs(split_pdf["label"][is_test].sum() - n_test * split_pdf["label"].mean())
        <= 0.5
    )
    assert abs(np.corrcoef(is_test, split_pdf["id"].rank())[0, 1]) < 5 / math.sqrt(
        len(split_pdf)
    )


def test_stratified_folds_are_balanced(spark, awkward_dir):
    sizes_df = (
        features.stratified_folds(spark, awkward_dir)
        .groupBy("label")
        .pivot("fold")
        .count()
    )
    assert sizes_df.columns == ["label", *"01234"]
    assert all(
        max(fold_sizes) - min(fold_sizes) <= 1 for _, *fold_sizes in sizes_df.collect()
    )


def test_only_columns_with_missing_values_are_reported_as_imputed(spark, caplog):
    rows = [
        (1, 0, 1.0, 5.0, None),
        (2, 1, math.nan, 6.0, None),
        (3, 0, 4.0, 7.0, None),
        (4, 0, None, 8.0, None),
    ]
    with caplog.at_level("INFO", "riskframe"):
        matrix = prepare(
            create_local_df(
                spark,
                rows,
                "id long, defaulted int, age double, whole double, empty double",
            )
        )
    assert (
        "filled 2 gaps in age with its median, 2.5" in caplog.text
        and "whole" not in caplog.text
    )
    assert matrix.imputed_columns().collect() == [
        ("age", 1, 1, 2, 2.5, 2),
        ("empty", 4, 0, 0, None, 0),
    ]
