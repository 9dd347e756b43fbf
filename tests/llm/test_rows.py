"""Row numbers of stored, computed and multiplied tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from wattlake.llm.rows import number_rows


def test_every_row_has_its_own_number(spark, tmp_path):
    made = spark.range(1000).select((F.col("id") % 7).alias("doc_id"), F.lit("made up").alias("text"))
    made.repartition(5).write.parquet(str(tmp_path / "docs"))
    stored = spark.read.parquet(str(tmp_path / "docs"))
    twice = stored.withColumn("again", F.explode(F.array(F.lit(1), F.lit(2))))
    for docs, rows in ((made, 1000), (stored, 1000), (stored.filter("doc_id > 3").select("text"), 428), (twice, 2000), (stored.union(stored), 2000), (made.limit(0), 0)):
        numbered = number_rows(docs)
        assert numbered.columns == [*docs.columns, "row"]
        found = sorted(r.row for r in numbered.collect())
        assert len(set(found)) == len(found) == rows and found == sorted(r.row for r in numbered.collect())
