"""Typed readers and writers: a CSV round trip keeps every value, including
quotes, commas and line breaks; empty text reads back as NULL (rows made up
for the test)."""

from __future__ import annotations

import datetime as dt
import csv
import os
import tempfile

from precis.plans.ingest import csv_ingest
from precis.sources.sinks import write_csv
from precis.sources.tables import SCHEMAS, read_csv_table


def test_csv_round_trip_keeps_awkward_text(spark):
    rows = [
        ("a1", "p1", 'He said "yes", then left.\nNew line here.', 1.5, -0.25,
         dt.datetime(2026, 1, 5, 10, 0), dt.datetime(2026, 1, 5, 11, 0)),
        ("a2", None, "", None, None, dt.datetime(2026, 2, 1), dt.datetime(2026, 2, 13)),
        ("a3", "p2", "tab\there, comma, and \r\n CR LF", 0.0, 3.0,
         dt.datetime(2026, 6, 29, 23, 59, 59), dt.datetime(2026, 6, 29, 23, 59, 59)),
        ("a4", "p3", None, 2.0, 2.0, dt.datetime(2026, 3, 3), dt.datetime(2026, 3, 3)),
        ("0012", "1e5", '  "back\\slash\\", \\" and blanks 😀\r\n  ', 0.1, 1 / 3, dt.datetime(2026, 3, 3), dt.datetime(2026, 3, 3)),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["summaries"])
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "summaries")
    write_csv(df, path)
    back = read_csv_table(spark, path, "summaries")
    assert back.schema == SCHEMAS["summaries"]
    want = sorted((*r[:2], r["text"] or None, *r[3:]) for r in df.collect())
    assert sorted(tuple(r) for r in back.collect()) == want


def test_csv_files_become_one_table(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    prompts = [("prompt_id", "prompt_question", "prompt_title", "prompt_text"), ("p1", "", ' "A" title', "Some\r\ntext")]
    files = {
        "summaries_train": [("student_id", "prompt_id", "text", "content", "wording"), ("007", "p1", " one,\r\n", 0.1, -1.5)],
        "summaries_test": [("student_id", "prompt_id", "text"), ("1e5", "p9", "two"), ("2", "", "")],
        "prompts_train": prompts, "prompts_test": prompts,
        "sample_submission": [("student_id", "content", "wording"), ("1e5", 0, 0), ("2", 0, 0)],
    }
    for name, rows in files.items():
        with open(f"{folder}/{name}.csv", "w", newline="", encoding="utf-8") as f:
            csv.writer(f, lineterminator="\n").writerows(rows)
    assert {tuple(r) for r in csv_ingest(spark, folder).collect()} == {
        ("train", "007", "p1", " one,\r\n", 0.1, -1.5, ' "A" title', None),
        ("test", "1e5", "p9", "two", None, None, None, None),
        ("test", "2", None, None, None, None, None, None)}
