"""Any malformed records in this file are synthetic test data."""

import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from riskframe.operators.profile import profile_columns
from riskframe.sources.tables import create_local_df
from tests.helpers import column


def write_csv_lines(path: Path, *lines: str, ending: str = "\n") -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("".join(line + ending for line in lines).encode())
    return str(path)


def test_profile_columns_returns_exact_counts(spark):
    rows = [(math.nan, "🚗a"), (math.nan, ""), (None, None), (1.0, "🚗a")]
    base_df = create_local_df(spark, rows, "number double, text string")
    df = base_df.select(F.lit(1).alias("one"), "*")
    assert sorted(profile_columns(df).collect(), key=lambda row: row.ordinal) == [
        ("one", 1, "whole", 4, 0, 1, 0),
        ("number", 2, "decimal", 4, 1, 2, 0),
        ("text", 3, "text", 4, 1, 2, 4),
    ]
    assert column(profile_columns(df.limit(0)), "n_rows", "ordinal") == [0, 0, 0]
