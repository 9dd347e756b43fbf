"""Intermediate files and when they go."""

from __future__ import annotations

import time

from wattlake.session import free_shuffles, materialize


def test_finished_queries_leave_no_shuffle_files(spark):
    def files() -> set[str]:
        found = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(found.size()) if (name := found.apply(i).getName()).startswith("shuffle_")}

    before = files()
    materialize(spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count(), "counts")
    made = files() - before
    assert made
    spark.range(1).collect()
    free_shuffles(spark)
    end = time.monotonic() + 30
    while made & files() and time.monotonic() < end:
        time.sleep(0.1)
    assert not made & files()
