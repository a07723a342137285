import pytest
from pyspark.sql import functions as F

from riskframe.operators import frequency
from riskframe.operators.frequency import frequent_values
from riskframe.operators.joins import lookup_join, estimate_table_bytes
from riskframe.queries.catalog import all_queries
from riskframe.queries.sql import load_statement
from tests.helpers import assert_same_rows, physical_plan, run_sql


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows share a hot key, a third have null keys, the rest are unique."""
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 3 == 1, F.col("id").cast("string")
    )
    return spark.range(9000).withColumn("key", key)


def test_lookup_join_broadcasts_small_table(skewed):
    assert "BroadcastHashJoin" in physical_plan(
        lookup_join(skewed, skewed.groupBy("key").count(), ["key"], ["id"])
    )


@pytest.mark.parametrize(
    "value",
    [
        "text",
        "binary(text)",
        "sequence(1, 100)",
        "struct(id, text)",
        "array(array(text, NULL))",
        "map(1, text)",
    ],
)
def test_table_size_estimate_includes_nested_values(spark, value):
    df = spark.range(2).withColumn("text", F.lit("x" * 1000))
    populated_df, null_df = (
        df.filter(F.col("id") == n).selectExpr(f"if(id = 0, {value}, NULL) AS value")
        for n in (0, 1)
    )
    assert (
        0 < estimate_table_bytes(null_df) < 100
        and 1000 < estimate_table_bytes(populated_df) < 2000
    )


def test_lookup_join_distributes_hot_keys_for_large_table(skewed, nothing_is_small):
    joined_df = lookup_join(
        skewed, skewed.groupBy("key").agg(F.count("*").alias("n")), ["key"], ["id"]
    )
    assert joined_df.columns == ["id", "key", "n"]
    assert dict(joined_df.groupBy("n").count().collect()) == {3000: 6000, 1: 3000}
    partition_counts_df = (
        joined_df.filter("n > 0").groupBy(F.spark_partition_id()).count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 2500


@pytest.mark.parametrize(
    "name",
    [
        "prepare_training_matrix",
        "encode_new_loans",
        "hidden_duplicates",
        "rejected_loans",
        "merge_feed_into_loans",
    ],
)
def test_queries_match_sql_without_broadcast_joins(
    spark, awkward_dir, nothing_is_small, name
):
    assert_same_rows(
        all_queries()[name](spark, awkward_dir),
        run_sql(awkward_dir, load_statement(name)),
    )


def test_frequent_values_are_exact_with_bucket_collisions(skewed, monkeypatch):
    monkeypatch.setattr(frequency, "KEY_BUCKETS", 2)
    assert frequent_values(skewed, "key", 0.01).collect() == [("hot", 3000, 6000)]
    assert frequent_values(skewed.filter("key IS NULL"), "key", 0.01).collect() == []
