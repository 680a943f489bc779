import pytest
from pyspark.sql import functions as F

from rackledger.operators import skew
from rackledger.session import session_settings
from tests.builders import frame
from tests.support import assert_same_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 2)
    fact_df = frame(
        spark,
        "id long, key long",
        [(i, [1, 1, 1, 2, 3, None][i % 6]) for i in range(60)],
    )
    dim_df = frame(
        spark,
        "key long, value string",
        [(1, "a"), (1, "b"), (3, "c"), (4, "d"), (None, "e")],
    )
    assert_same_rows(
        skew.salted_join(fact_df, dim_df, ["key"], how, spread="id"),
        fact_df.join(dim_df, "key", how),
    )


def test_salted_join_distributes_hot_key_without_aqe(spark):
    fact_df = spark.range(60_000).withColumn("key", F.lit(7) + F.col("id") % 1)
    joined_df = skew.salted_join(
        fact_df, spark.range(10).toDF("key"), ["key"], spread="id"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 20_000
