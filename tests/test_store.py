"""Keyed upserts and the document index on hand-made rows."""

import datetime as dt
import os
import pathlib

import pytest
from builders import entry, insert
from oracle import spark_rows
from pyspark.sql import functions as F

from shopflow.operators.search import page_bounds
from shopflow.sources import store
from shopflow.sources.documents import read_documents, write_documents
from shopflow.streaming.state import keep_on_time

SCHEMA = "k string, v string, n bigint, d date"


def _rows(spark, rows):
    return spark.createDataFrame([(k, v, n, dt.date.fromisoformat(d) if d else None) for k, v, n, d in rows], SCHEMA)


def test_upsert_replaces_adds_and_is_idempotent(spark, scratch):
    path = f"{scratch}/t"
    store.upsert(spark, _rows(spark, [("a", "1", 1, "2024-05-01"), ("b", "1", 1, "2024-05-02")]), path, ["k"], "d", ["n"])
    batch = _rows(spark, [("a", "2", 2, "2024-05-01"), ("c", "1", 1, "2024-05-03")])
    store.upsert(spark, batch, path, ["k"], "d", ["n"])
    once = spark_rows(store.read_stored(spark, path).select("k", "v", "n", "d"))
    store.upsert(spark, batch, path, ["k"], "d", ["n"])
    assert spark_rows(store.read_stored(spark, path).select("k", "v", "n", "d")) == once
    assert {r[0]: r[1] for r in once} == {"a": "2", "b": "1", "c": "1"}


def test_older_rows_do_not_win(spark, scratch):
    path = f"{scratch}/t"
    store.upsert(spark, _rows(spark, [("a", "new", 5, "2024-05-01")]), path, ["k"], "d", ["n"])
    store.upsert(spark, _rows(spark, [("a", "old", 3, "2024-05-01")]), path, ["k"], "d", ["n"])
    assert store.read_stored(spark, path).first().v == "new"


def test_moved_key_leaves_its_old_partition(spark, scratch):
    path = f"{scratch}/t"
    store.upsert(spark, _rows(spark, [("a", "1", 1, "2024-05-01"), ("b", "1", 1, "2024-05-02")]), path, ["k"], "d", ["n"])
    store.upsert(spark, _rows(spark, [("a", "2", 2, "2024-05-02")]), path, ["k"], "d", ["n"])
    got = sorted((r.k, r.v, str(r.d)) for r in store.read_stored(spark, path).collect())
    assert got == [("a", "2", "2024-05-02"), ("b", "1", "2024-05-02")]


def test_deletes_and_empty_batches(spark, scratch):
    path = f"{scratch}/t"
    store.upsert(spark, _rows(spark, [("a", "1", 1, "2024-05-01"), ("b", "1", 1, "2024-05-01")]), path, ["k"], "d", ["n"])
    empty = _rows(spark, []).where(F.lit(False))
    store.upsert(spark, empty, path, ["k"], "d", ["n"])
    assert store.read_stored(spark, path).count() == 2
    gone = spark.createDataFrame([("a",)], "k string")
    store.upsert(spark, empty, path, ["k"], "d", ["n"], deletes=gone)
    assert [r.k for r in store.read_stored(spark, path).collect()] == ["b"]


def test_documents_replace_by_id_and_append_without_id(spark, scratch):
    path = f"{scratch}/index"
    # Two documents share an id within the index, as a rewrite would.
    docs = spark.createDataFrame(
        [("1", "first", dt.date(2024, 5, 1)), (None, "lone", dt.date(2024, 5, 1))], "doc_id string, body string, dt date"
    )
    write_documents(spark, docs, path, batch_id=0)
    again = spark.createDataFrame(
        [("1", "second", dt.date(2024, 5, 1)), (None, "lone", dt.date(2024, 5, 1))], "doc_id string, body string, dt date"
    )
    report = write_documents(spark, again, path, batch_id=1)
    got = sorted((r.doc_id or "", r.body) for r in read_documents(spark, path).collect())
    assert got == [("", "lone"), ("", "lone"), ("1", "second")]
    assert [(r.outcome, r["items"]) for r in report.collect()] == [("written", 2)]
    write_documents(spark, again, path, batch_id=1)
    assert read_documents(spark, path).count() == 3


def test_large_documents_and_empty_ids_are_kept(spark, scratch):
    path = f"{scratch}/index"
    day = dt.date(2024, 5, 1)
    docs = spark.createDataFrame([("1", "x" * 70_000, day), ("", "no id text", day)], "doc_id string, body string, dt date")
    write_documents(spark, docs, path, batch_id=0)
    assert {r.doc_id for r in read_documents(spark, path).collect()} == {"1", ""}


def test_emptied_partitions_leave_other_days_alone(spark, scratch, monkeypatch):
    path = f"{scratch}/t"
    first = _rows(spark, [("a", "1", 1, "2024-05-01"), ("b", "1", 1, "2024-05-02"), ("c", "1", 1, "2024-05-03")])
    store.upsert(spark, first, path, ["k"], "d", ["n"])
    moved = _rows(spark, [("a", "2", 2, "2024-05-02")])
    write, days = store.write_partitions, []

    def failing(df, *where):
        days.append({str(r.d) for r in df.select("d").distinct().collect()})
        raise OSError("made up for this test")

    monkeypatch.setattr(store, "write_partitions", failing)
    with pytest.raises(OSError):
        store.upsert(spark, moved, path, ["k"], "d", ["n"])
    monkeypatch.setattr(store, "write_partitions", write)
    for _ in range(2):
        store.upsert(spark, moved, path, ["k"], "d", ["n"])
        got = sorted((r.k, r.v, str(r.d)) for r in store.read_stored(spark, path).collect())
        assert got == [("a", "2", "2024-05-02"), ("b", "1", "2024-05-02"), ("c", "1", "2024-05-03")]
    assert days == [{"2024-05-01", "2024-05-02"}]


def test_half_written_staging_is_left_out(spark, scratch):
    path = f"{scratch}/t"
    rows = _rows(spark, [(str(i), "1", 1, "2024-05-01") for i in range(100)]).repartition(4)
    store.upsert(spark, rows, path, ["k"], "d", ["n"])
    rows.write.mode("overwrite").parquet(f"{path}_staging")
    # As if the writer had stopped after it moved the first of four files into place.
    parts = sorted(name for name in os.listdir(f"{path}_staging") if name.startswith("part-"))
    for name in ["_SUCCESS", *parts[1:]]:
        os.remove(f"{path}_staging/{name}")
    store.upsert(spark, _rows(spark, [("0", "2", 2, "2024-05-01")]), path, ["k"], "d", ["n"])
    assert sorted(row.v for row in store.read_stored(spark, path).collect()) == ["1"] * 99 + ["2"]


def test_page_numbers_do_not_overflow(spark):
    row = spark.range(1).select(*page_bounds(F.lit(2_000_000), F.lit(5_000))).first()
    assert tuple(row) == (9_999_995_001, 10_000_000_000)


def test_rows_of_one_entry_do_not_make_each_other_late(spark):
    rows = spark.createDataFrame([(1, 0, 9_000), (1, 1, 10), (2, 0, 20), (2, 1, 8_990)], "entry_id long, pos int, t long")
    kept = keep_on_time(rows, ["entry_id", "pos"], "t", 100)
    assert sorted((r.entry_id, r.pos) for r in kept.collect()) == [(1, 0), (1, 1), (2, 1)]
