"""What writing a table leaves behind."""

import time

from pyspark.sql import functions as F

from crease.session import run_dir, write_table


def test_written_tables_leave_no_shuffle_files(spark):
    def files():
        return spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n").count("shuffle_")

    before = files()
    table = write_table(spark.range(1000).repartition(4).groupBy(F.col("id") % 7).count(), run_dir(spark, "test"))
    for _ in range(50):
        if files() <= before:
            break
        time.sleep(0.1)
    assert files() <= before
    assert table.count() == 7
