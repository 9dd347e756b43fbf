"""Production facts streamed in pieces equal the batch load, over restarts too."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq

from tests.compare import normalize
from wattlake.plans import jobs
from wattlake.session import scratch_path
from wattlake.streaming import facts


def deal(source: str, target, parts: int) -> list[str]:
    """Deal a table's rows over files, so that pages and their rows come apart."""
    table = pq.read_table(source)
    os.makedirs(target)
    files = []
    for i in range(parts):
        files.append(os.path.join(target, f"part-{i}.parquet"))
        pq.write_table(table.take(list(range(i, len(table), parts))), files[-1])
    return files


def test_facts_equal_the_batch_load_after_a_restart(spark, tiny_dir, tmp_path):
    pages, rows = (deal(f"{tiny_dir}/{name}.parquet", tmp_path / name, 4) for name in ("responses", "prod_reports"))
    landed = {name: tmp_path / f"landed-{name}" for name in ("pages", "rows")}
    root = scratch_path(spark, "stream")
    counts = []
    for some in (slice(0, 1), slice(1, 4), slice(4, 4)):
        for folder, files in zip(landed.values(), (pages, rows)):
            os.makedirs(folder, exist_ok=True)
            for file in files[some]:
                shutil.copy(file, folder)
        facts.run_fact_stream(spark, tiny_dir, root, str(landed["pages"]), str(landed["rows"]), max_files_per_trigger=1)
        counts.append(spark.read.parquet(f"{root}/rows").count())
    want = jobs.load_monthly_production(spark, tiny_dir)
    assert normalize(facts.streamed_facts(spark, root).select(*want.columns).collect()) == normalize(want.collect())
    rejects = jobs.production_load_rejects(spark, tiny_dir).collect()
    assert normalize(facts.streamed_rejects(spark, root).collect()) == normalize(rejects)
    assert counts[0] < counts[1] == counts[2]


def test_one_table_file_does_not_take_in_its_neighbours(spark, tiny_dir, tmp_path):
    for name in ("responses", "prod_reports", "facets"):
        shutil.copy(f"{tiny_dir}/{name}.parquet", tmp_path)
    shutil.copy(tmp_path / "facets.parquet", tmp_path / "prod_reports_old.parquet")
    got = jobs.stream_production_facts(spark, str(tmp_path))
    assert normalize(got.collect()) == normalize(jobs.load_monthly_production(spark, tiny_dir).select(*got.columns).collect())
