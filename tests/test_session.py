"""What jobs leave on the executors' disks."""

from snapfeed.session import materialize


def test_materialize_leaves_no_shuffle_files(spark, tmp_path):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {str(f) for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}
    before = shuffled()
    materialize(spark.range(10_000).repartition("id"), str(tmp_path / "rows"))
    assert not shuffled() - before
