"""Jobs whose tasks stay small while their input grows."""

import os

from snapfeed.session import small_tasks


def test_more_input_makes_more_tasks(spark, tmp_path):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, "2")
    try:
        rows = spark.range(2_000_000).selectExpr("uuid() AS id").repartition("id")
        with small_tasks(spark):
            rows.write.parquet(str(tmp_path / "rows"))
    finally:
        spark.conf.set(name, before)
    files = [f for f in os.listdir(tmp_path / "rows") if f.endswith(".parquet")]
    assert len(files) >= 5
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None) is None
