"""The streaming upsert survives restarts: a second run picks up only the
new file, and the keyed table then holds each student's latest submission.
The summary rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from precis.sources.tables import SCHEMAS
from precis.streaming import summaries as st


def ts(day, hour=0):
    return dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)


ARROW_SCHEMA = pa.schema([("student_id", pa.string()), ("prompt_id", pa.string()), ("text", pa.string()),
                          ("content", pa.float64()), ("wording", pa.float64()),
                          ("submitted_at", pa.timestamp("us", tz="UTC")), ("ingested_at", pa.timestamp("us", tz="UTC"))])


def write_file(folder, name, rows):
    """One Parquet file named ``name`` in ``folder``, as the summary log delivers them."""
    columns = list(zip(*rows))
    table = pa.Table.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(columns, ARROW_SCHEMA)],
                                 schema=ARROW_SCHEMA)
    pq.write_table(table, os.path.join(folder, name))


def read_table(spark, folder, target, checkpoint):
    return {r["student_id"]: r for r in st.upserted_students(spark, folder, target, checkpoint, "summaries*").collect()}


def test_upsert_restarts_and_keeps_latest(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    src, target, checkpoint = (os.path.join(base, p) for p in ("in", "table", "checkpoint"))
    os.makedirs(src)
    first = [("s1", "p1", "old text", 1.0, 2.0, ts(5), ts(5, 1)),
             ("s1", "p1", "old text", 1.0, 2.0, ts(5), ts(5, 1)),  # exact repeat
             ("s2", "p2", None, None, None, ts(6), ts(6, 2))]
    write_file(src, "summaries_1.parquet", first)
    table = read_table(spark, src, target, checkpoint)
    assert table["s1"]["text"] == "old text" and table["s1"]["revisions"] == 1
    assert table["s2"]["text"] is None

    again = read_table(spark, src, target, checkpoint)
    assert {k: tuple(v) for k, v in again.items()} == {k: tuple(v) for k, v in table.items()}

    second = [("s1", "p1", "new text", 3.0, 4.0, ts(7), ts(7, 1))]
    write_file(src, "summaries_2.parquet", second)
    table = read_table(spark, src, target, checkpoint)
    assert table["s1"]["text"] == "new text" and table["s1"]["revisions"] == 2
    assert table["s1"]["content"] == 3.0
    assert set(table) == {"s1", "s2"}


def test_late_rows_count_in_any_order_and_from_a_folder(spark):
    """A later file may hold older rows, and a row may arrive weeks after its day."""
    base = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(base, "in", "summaries.parquet")
    os.makedirs(src)
    paths = [os.path.join(base, p) for p in ("rows", "progress")]
    write_file(src, "part-1.parquet", [("s1", "p1", "a", 1.0, 1.0, ts(30), ts(30, 1))])
    assert st.arrived_rows(spark, os.path.join(base, "in"), *paths).count() == 1
    write_file(src, "part-0.parquet", [("s2", "p1", "b", 1.0, 1.0, ts(2), ts(30)),  # 28 days late, older than the first
                                       ("s1", "p1", "a", 1.0, 1.0, ts(30), ts(30, 1)),  # copy in another batch
                                       ("s3", "p1", "c", None, None, ts(2, 5), ts(2, 6))])
    rows = st.arrived_rows(spark, os.path.join(base, "in"), *paths)
    assert sorted(r["student_id"] for r in rows.collect()) == ["s1", "s2", "s3"]
    days = {r["day"].isoformat(): (r["submissions"], r["students"], r["late"]) for r in st.daily_counts(rows).collect()}
    assert days == {"2026-01-30": (1, 1, 0), "2026-01-02": (2, 2, 1)}


def test_repeated_batches_and_copies_change_nothing(spark):
    """A batch that failed after its merge runs again; only splits with new rows are written."""
    target = os.path.join(tempfile.mkdtemp(prefix="stream-test-"), "table")
    schema = SCHEMAS["summaries"]

    def merge(batch_id, *rows):
        st.merge_batch(spark.createDataFrame(rows, schema), batch_id, target)
        found = st.read_splits(spark, "students", st.newest(st.merges(spark, target)), st.STATE)
        return {r["student_id"]: (r["text"], r["revisions"]) for r in found.collect()}

    old, late = ("s1", "p1", "a", 1.0, 1.0, ts(9), ts(9)), ("s1", "p1", "b", None, 1.0, ts(3), ts(20))
    other = ("s2", "p1", None, float("nan"), None, ts(4), ts(4))
    assert merge(0, old, old, other) == {"s1": ("a", 1), "s2": (None, 1)}
    assert merge(1, late, old) == {"s1": ("a", 2), "s2": (None, 1)}
    assert merge(1, late, old) == {"s1": ("a", 2), "s2": (None, 1)}
    before = st.merges(spark, target)
    assert [batch for batch, _, _ in before] == [0, 0, 1]
    assert merge(2, other, late) == {"s1": ("a", 2), "s2": (None, 1)}
    assert st.merges(spark, target) == before
