"""Streaming jobs: stopped part-way and restarted, they end with exactly the
batch results, no row lost or counted twice."""

import hashlib
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pagemill.operators import hits as hit_ops
from pagemill.sources import captured
from pagemill.streaming import counts, downloads, objects, progress, records
from pagemill.streaming.common import start
from tests import brute

STATIC = ["searches", "ingest_runs", "stored_objects", "image_records"]
STREAMED = ["page_responses", "asset_responses"]
PARTS = 3


@pytest.fixture
def landing(data_dir, tmp_path_factory):
    """A copy of the sf0.01 tables whose captures are split, in capture order,
    into files; only the first two files have landed yet."""
    source = os.path.join(data_dir, "sf0.01")
    root = tmp_path_factory.mktemp("landing")
    later = {}
    for name in STATIC:
        shutil.copy(os.path.join(source, f"{name}.parquet"), root / f"{name}.parquet")
    for name in STREAMED:
        table = pq.read_table(os.path.join(source, f"{name}.parquet"))
        folder = root / f"{name}.parquet"
        folder.mkdir()
        size = -(-table.num_rows // PARTS)
        for i in range(PARTS):
            path = folder / f"part-{i}.parquet"
            chunk = table.slice(i * size, size)
            if i < PARTS - 1:
                pq.write_table(chunk, path)
                os.utime(path, (1_000_000 + i, 1_000_000 + i))
            else:
                later[name] = (chunk, path)
    return str(root), later


def land_rest(later):
    for chunk, path in later.values():
        if not os.path.exists(path):
            pq.write_table(chunk, path)
            os.utime(path, (2_000_000, 2_000_000))


def run_twice(landing, job, tmp_path):
    root, later = landing
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    job(root, out, checkpoint)
    land_rest(later)
    return job(root, out, checkpoint)


def rows(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_dedupe_downloads(spark, data_dir, landing, tmp_path):
    final = run_twice(landing, lambda r, o, c: downloads.dedupe_downloads(spark, r, o, c, 1), tmp_path)
    source = os.path.join(data_dir, "sf0.01")
    first = {}
    for row in brute.read(source, "asset_responses"):
        first.setdefault(row["download_id"], row)
    assert final.count() == len(first)
    assert sorted(r.download_id for r in final.collect()) == sorted(first)


def test_records_from_responses(spark, data_dir, landing, tmp_path):
    final = run_twice(landing, lambda r, o, c: records.records_from_responses(spark, r, o, c, 1), tmp_path)
    root = os.path.join(data_dir, "sf0.01")
    parsed = hit_ops.parsed_hits(captured.page_responses(spark, root))
    expected = hit_ops.assign_object_urls(parsed, captured.ingest_runs(spark, root)).select(*records.RECORD_COLUMNS)
    assert rows(final) == rows(expected)


def test_outcome_counts_by_hour(spark, data_dir, landing, tmp_path):
    final = run_twice(landing, lambda r, o, c: counts.outcome_counts_by_hour(spark, r, o, c,
                                                                             max_files_per_trigger=1), tmp_path)
    expected = brute.outcome_counts_by_hour(os.path.join(data_dir, "sf0.01"))
    got = {(r.hour, r.outcome): r.responses for r in final.collect()}
    assert got == expected


@pytest.mark.parametrize("days", [4, 1])
def test_outcome_counts_drop_late_rows(spark, data_dir, tmp_path, days):
    # At sf0.1 some answers land days after later fetches; the brute force
    # applies the lateness rule row by row in capture order.
    import datetime as dt
    root = os.path.join(data_dir, "sf0.1")
    final = counts.outcome_counts_by_hour(spark, root, str(tmp_path / "o"), str(tmp_path / "c"),
                                          lateness=dt.timedelta(days=days))
    got = {(r.hour, r.outcome): r.responses for r in final.collect()}
    expected = brute.outcome_counts_by_hour(root, lateness_days=days)
    assert got == expected
    distinct = len({r["response_id"] for r in brute.read(root, "page_responses")})
    if days == 1:
        assert sum(got.values()) < distinct


def test_run_progress(spark, data_dir, landing, tmp_path):
    final = run_twice(landing, lambda r, o, c: progress.run_progress(spark, r, o, c, 1), tmp_path)
    root = os.path.join(data_dir, "sf0.01")
    expected = {}
    seen = set()
    for row in brute.read(root, "page_responses"):
        if ("p", row["response_id"]) in seen:
            continue
        seen.add(("p", row["response_id"]))
        e = expected.setdefault(row["run_id"], [0, 0, 0, 0, None])
        if row["page_id"] is not None:
            e[0 if brute.page_outcome(row) == "ok" else 1] += 1
        e[4] = row["fetched_at"] if e[4] is None else max(e[4], row["fetched_at"])
    for row in brute.read(root, "asset_responses"):
        if ("d", row["download_id"]) in seen:
            continue
        seen.add(("d", row["download_id"]))
        e = expected.setdefault(row["run_id"], [0, 0, 0, 0, None])
        ok = row["error"] not in ("retries_exhausted", "transport_error") and row["status"] == 200
        e[2 if ok else 3] += 1
        e[4] = row["fetched_at"] if e[4] is None else max(e[4], row["fetched_at"])
    got = {r.run_id: [r.pages_ok, r.pages_other, r.downloads_ok, r.downloads_other,
                      r.last_fetched_at] for r in final.collect()}
    assert set(got) == set(expected)
    for run_id, e in expected.items():
        assert got[run_id][:4] == e[:4]
        assert got[run_id][4].replace(tzinfo=None) == e[4].astimezone(__import__("datetime").timezone.utc).replace(
            tzinfo=None)


def test_choices_of_objects_need_no_state_for_each_url(spark, data_dir, tmp_path):
    writer = objects.objects_writer(spark, os.path.join(data_dir, "sf0.001"), f"folder:{tmp_path / 'store'}",
                                    str(tmp_path / "out"))
    query = start(writer, str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert query.recentProgress and not any(p.stateOperators for p in query.recentProgress)
    assert objects.final_objects(spark, str(tmp_path / "out")).count() > 0


def test_a_url_belongs_to_the_latest_run_that_keeps_an_object(spark):
    decisions = spark.createDataFrame(
        [(1, "s3://b/x", 10, "ok", "b"), (2, "s3://b/x", 20, "ok", "b"), (3, "s3://b/x", 30, "transport_error", "b"),
         (1, "s3://b/y", 11, "retries_exhausted", "b"), (3, "s3://b/z", 31, "transport_error", "b")],
        "run_id long, s3_url string, download_id long, asset_outcome string, bucket string")
    starts = spark.createDataFrame([(1, 5), (2, 4), (3, 9)], "run_id long, run_started int")
    assert {tuple(r) for r in objects.key_owners(decisions, starts).collect()} == {
        ("s3://b/x", 1, 10), ("s3://b/y", 1, 11)}


def test_lateness_state_carries_across_micro_batches(spark, data_dir, tmp_path):
    # sf0.1 answers split into five files in capture order, one file per
    # micro-batch: the running maximum and the seen ids must carry over.
    import datetime as dt
    source = os.path.join(data_dir, "sf0.1")
    root = tmp_path / "landing"
    root.mkdir()
    table = pq.read_table(os.path.join(source, "page_responses.parquet"))
    folder = root / "page_responses.parquet"
    folder.mkdir()
    size = -(-table.num_rows // 5)
    for i in range(5):
        path = folder / f"part-{i}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    final = counts.outcome_counts_by_hour(spark, str(root), str(tmp_path / "o"), str(tmp_path / "c"),
                                          lateness=dt.timedelta(days=1), max_files_per_trigger=1)
    got = {(r.hour, r.outcome): r.responses for r in final.collect()}
    assert got == brute.outcome_counts_by_hour(source, lateness_days=1)


def test_progress_follows_files_while_running(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.01")
    root = tmp_path / "landing"
    root.mkdir()
    folders = {}
    for name in STREAMED:
        folders[name] = root / f"{name}.parquet"
        folders[name].mkdir()
    tables = {name: pq.read_table(os.path.join(source, f"{name}.parquet")) for name in STREAMED}
    out = str(tmp_path / "out")
    query = start(progress.run_progress_writer(spark, str(root), out), str(tmp_path / "checkpoint"), "1 second")
    try:
        for i in range(2):
            for name, table in tables.items():
                half = -(-table.num_rows // 2)
                pq.write_table(table.slice(i * half, half), folders[name] / f"part-{i}.parquet")
            query.processAllAvailable()
        live = {r.run_id: (r.pages_ok, r.downloads_ok) for r in progress.progress_table(spark, out).collect()}
    finally:
        query.stop()
    batch = {r.run_id: (r.pages_ok, r.downloads_ok) for r in progress.run_progress(
        spark, source, str(tmp_path / "o2"), str(tmp_path / "c2")).collect()}
    assert live == batch
