"""Logistic regression training cost: fitting must not copy the training rows or scan them once per fold."""

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from riskframe.models import logistic
from riskframe.models.base import FitSpec, TrainingSet, fit_all
from riskframe.models.logistic import LogisticLearner


@pytest.fixture
def rows(spark):
    row_id = F.col("id")
    label = ((row_id % 7 + row_id % 3) > 5).cast("int")
    return spark.range(0, 210, 1, 2).withColumns(
        {"x": row_id % 7, "label": label, "fold": row_id % 5}
    )


def test_fit_rejects_infinite_feature_values(rows):
    invalid_df = rows.withColumn(
        "x", F.when(F.col("id") == 3, float("inf")).otherwise(F.col("x"))
    )
    with pytest.raises(PythonException, match="infinite values"):
        fit_all(TrainingSet(invalid_df, ["id"], ["x"]), [FitSpec(LogisticLearner())])
