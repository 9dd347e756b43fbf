"""Saved JSON pages read back into exactly the stored raw tables."""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow.parquet as pq

from tests.compare import normalize
from wattlake.sources.api_json import FEED_FIELDS, read_saved_pages

FEED_TABLE = {"generator": "gen_reports", "production": "prod_reports"}


def _write_pages(src_dir: str, out: str) -> None:
    """Write the stored pages of both feeds as one JSON file per page."""
    pages = pq.read_table(os.path.join(src_dir, "responses.parquet")).to_pylist()
    rows = {feed: {} for feed in FEED_TABLE}
    for feed, table in FEED_TABLE.items():
        for r in pq.read_table(os.path.join(src_dir, f"{table}.parquet")).to_pylist():
            rows[feed].setdefault(r["response_id"], []).append(r)
    for p in pages:
        fields = FEED_FIELDS[p["feed"]]
        folder = os.path.join(out, f"feed={p['feed']}", f"plant_id={p['plant_id']}",
                              f"request_id={p['request_id']}", f"page_offset={p['page_offset']}")
        os.makedirs(folder, exist_ok=True)
        stamp = int(p["fetched_at"].timestamp())
        if p["body"] is not None:
            text = p["body"]
        else:
            body = {}
            if p["error"] is not None:
                body["error"] = p["error"]
            page_rows = sorted(rows[p["feed"]].get(p["response_id"], []), key=lambda r: r["pos"])
            if p["total"] is not None or page_rows:
                body["response"] = {"total": p["total"],
                                    "data": [{api: r[col] for api, col in fields.items()} for r in page_rows]}
            text = json.dumps(body)
        with open(os.path.join(folder, f"{p['response_id']}_{p['http_status']}_{stamp}.json"), "w") as fh:
            fh.write(text)


def test_saved_json_pages_round_trip(spark, tiny_dir):
    out = tempfile.mkdtemp(prefix="pages-", dir="/tmp")
    _write_pages(tiny_dir, out)
    stored = spark.read.parquet(os.path.join(tiny_dir, "responses.parquet"))
    for feed, table in FEED_TABLE.items():
        responses, rows = read_saved_pages(spark, out, feed)
        want = stored.filter(stored.feed == feed).select(*responses.columns)
        bodies = {r.response_id: r.body for r in want.collect()}
        got = responses.collect()
        assert normalize([tuple(r)[:-1] for r in got]) == normalize([tuple(r)[:-1] for r in want.collect()])
        assert all((r.body is None) == (bodies[r.response_id] is None) for r in got)
        stored_rows = spark.read.parquet(os.path.join(tiny_dir, f"{table}.parquet")).select(*rows.columns)
        assert normalize(rows.collect()) == normalize(stored_rows.collect())


def test_reports_run_on_saved_json_pages(spark, tiny_dir):
    from wattlake.plans import reports
    from wattlake.plans.warehouse import Warehouse
    from wattlake.sources.api_json import saved_page_tables
    out = tempfile.mkdtemp(prefix="pages-", dir="/tmp")
    _write_pages(tiny_dir, out)
    results = []
    for wh in (Warehouse(spark, tiny_dir, tables=saved_page_tables(spark, out)), Warehouse(spark, tiny_dir)):
        results.append(normalize(reports.state_generation(wh.facts(2021), wh.plants).collect()))
    assert results[0] == results[1]


def _write_facet_lists(src_dir: str, out: str) -> None:
    """Write each run of consecutive entries of one facet as one served list file."""
    for table in ("facets", "plant_facets"):
        entries = sorted(pq.read_table(os.path.join(src_dir, f"{table}.parquet")).to_pylist(),
                         key=lambda r: r["entry_id"])
        runs = []
        for r in entries:
            if runs and runs[-1][-1]["facet"] == r["facet"] and runs[-1][-1]["entry_id"] + 1 == r["entry_id"]:
                runs[-1].append(r)
            else:
                runs.append([r])
        for run in runs:
            folder = os.path.join(out, f"facet={run[0]['facet']}")
            os.makedirs(folder, exist_ok=True)
            body = {"response": {"totalFacets": str(len(run)),
                                 "facets": [{"id": r["id"], "name": r["name"]} for r in run]}}
            with open(os.path.join(folder, f"{run[0]['entry_id']}.json"), "w") as fh:
                json.dump(body, fh)


def test_saved_facet_lists_round_trip(spark, tiny_dir):
    from wattlake.sources.api_json import read_saved_facet_lists
    out = tempfile.mkdtemp(prefix="facets-", dir="/tmp")
    _write_facet_lists(tiny_dir, out)
    tables = read_saved_facet_lists(spark, out)
    for name, df in tables.items():
        stored = spark.read.parquet(os.path.join(tiny_dir, f"{name}.parquet")).select(*df.columns)
        assert normalize(df.collect()) == normalize(stored.collect()), name
