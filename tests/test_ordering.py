"""Test order statistics, ranks and running totals against reference results computed in Python."""

import math
import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from riskframe.operators import order_statistics
from riskframe.operators.order_statistics import Distribution, medians, quantile_cuts
from riskframe.operators.ranking import (
    add_row_numbers,
    add_row_numbers_by_group,
    add_running_totals,
)
from riskframe.sources.tables import create_local_df
from tests.helpers import column, physical_plan


@pytest.mark.parametrize("n_parts", [2000, order_statistics.PARTS_PER_PASS])
def test_order_statistics_are_exact_at_every_rank(spark, monkeypatch, n_parts):
    monkeypatch.setattr(order_statistics, "PARTS_PER_PASS", n_parts)
    rng = random.Random(1)
    columns = {
        "spread": [
            rng.gauss(0, 1) * 10 ** rng.randrange(-300, 300) for _ in range(100)
        ],
        "crowded": [1 + rng.randrange(500) * 2.0**-52 for _ in range(200)] + [1.001],
        "hot": [7.0] * 150 + [7 + rng.gauss(0, 0.01) for _ in range(150)],
        "extreme": [
            0.0,
            -0.0,
            5e-324,
            -5e-324,
            1.7e308,
            -1.7e308,
            1.701e308,
            math.inf,
            -math.inf,
        ],
    }
    rows = [
        (column_no, value)
        for column_no, values in enumerate(columns.values())
        for value in [*values, None]
    ]
    distribution = Distribution(
        create_local_df(spark, rows, "column_no int, value double"), list(columns)
    )
    assert distribution.counts == {
        name: len(values) for name, values in columns.items()
    }
    actual = distribution.at(
        {name: range(1, len(values) + 1) for name, values in columns.items()}
    )
    assert actual == {name: sorted(values) for name, values in columns.items()}


def test_longs_beyond_double_precision_remain_distinct(spark):
    values = [
        -(2**63),
        -(2**63) + 1,
        0,
        2**62,
        2**62 + 1,
        2**62 + 2,
        2**63 - 2,
        2**63 - 1,
    ]
    df = create_local_df(
        spark, [(0, value) for value in values], "column_no int, value long"
    )
    assert Distribution(df, ["x"]).at({"x": range(1, 9)}) == {"x": values}


def test_weights_are_treated_as_frequencies(spark):
    df = create_local_df(
        spark,
        [(0, 1.0, 1), (0, 1.001, 1), (0, 1.002, 4)],
        "column_no int, value double, weight long",
    )
    assert Distribution(df, ["x"]).middle_values() == {"x": [1.002, 1.002]}


def test_medians_and_quantile_cuts_ignore_null_and_nan(spark):
    rows = [
        (10, 1.0, None),
        (20, math.nan, math.nan),
        (31, 3.0, None),
        (40, None, None),
    ]
    df = create_local_df(spark, rows, "a int, b double, c double")
    assert medians(df, "abc") == {"a": 25.5, "b": 2.0, "c": None}
    assert quantile_cuts(df, "abc", 4) == {"a": [10, 20, 31], "b": [1, 1, 3], "c": []}


def test_row_numbers_are_consecutive_across_partitions_with_skew(
    spark, many_partitions
):
    rng = random.Random(2)
    rows = [(row_id, rng.choice([5, 5, rng.randrange(10)])) for row_id in range(900)]
    numbered_df = add_row_numbers(
        create_local_df(spark, rows, "id int, value int"),
        [F.desc("value"), "id"],
        "n",
        start=0,
    )
    assert column(numbered_df, "n", order="n") == list(range(900))
    assert column(numbered_df, "id", order="n") == [
        row[0] for row in sorted(rows, key=lambda row: (-row[1], row[0]))
    ]
    assert (
        numbered_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 200
    )


def test_row_numbering_handles_empty_input(spark):
    assert add_row_numbers(spark.range(0), ["id"], "n").count() == 0
    assert (
        add_row_numbers_by_group(
            spark.range(0).withColumn("g", F.lit(1)), ["g"], ["id"]
        ).count()
        == 0
    )


def test_running_totals_accumulate_across_range_partitions(spark, many_partitions):
    rng = random.Random(3)
    groups = (
        rng.choice(["hot", "hot", None, f"g{rng.randrange(30)}"]) for _ in range(600)
    )
    rows = [(row_id, group, rng.randrange(5)) for row_id, group in enumerate(groups)]
    totals_df = add_running_totals(
        create_local_df(spark, rows, "id int, g string, x long"), ["g"], ["id"], ["x"]
    )
    assert "SinglePartition" not in physical_plan(totals_df)
    expected = {}
    for group in {row[1] for row in rows}:
        ids, _, amounts = zip(*(row for row in rows if row[1] == group))
        expected |= {
            row_id: (running_total, sum(amounts))
            for row_id, running_total in zip(ids, accumulate(amounts))
        }
    assert {
        row.id: (row.x_so_far, row.x_total) for row in totals_df.collect()
    } == expected


def test_running_totals_accumulate_across_arrow_batches_without_extra_shuffle(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    totals_df = add_running_totals(
        session.range(90).withColumn("g", F.col("id") % 3), ["g"], ["id"], ["id"]
    )
    assert column(totals_df, "id_so_far") == [
        sum(range(row_id % 3, row_id + 1, 3)) for row_id in range(90)
    ]
    assert "partitioning(" not in physical_plan(totals_df)
