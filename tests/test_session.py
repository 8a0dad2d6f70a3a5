"""Helpers that store results between steps."""

from pyspark.sql import functions as F

from gatewatch.session import written


def test_written_results_leave_no_shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        return set(blocks.getAllFiles().mkString("\n").split("\n"))

    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, setting = shuffle_files(), spark.conf.get(name)
    counts = written(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert not {f for f in shuffle_files() - before if "/shuffle_" in f}
    assert counts.count() == 7 and spark.conf.get(name) == setting
