"""Published versions stay readable, by month and as the newest one, also when a later run breaks off."""

from __future__ import annotations

import pytest

from precis.plans import versions
from precis.plans.common import Inputs
from precis.session import source_tag


def test_versions_are_found_by_month(spark, odd_root, monkeypatch):
    months = [r["month"] for r in versions.summary_versions(spark, odd_root).orderBy("month").collect()]
    now = Inputs(spark, odd_root).usable
    newest = versions.read_version(spark, odd_root)
    assert newest.count() == now.count() == newest.join(now, ["student_id", "submitted_at"]).count()
    first = versions.read_version(spark, odd_root, months[0]).count()
    assert 0 < first < newest.count()

    def broken(*_):
        raise OSError("made up for the test")

    monkeypatch.setattr(versions, "write_parquet", broken)
    with pytest.raises(OSError):
        versions.summary_versions(spark, odd_root)
    assert versions.read_version(spark, odd_root, months[0]).count() == first
    expired = versions.expired_versions(spark, odd_root, months[2])
    assert {r["month"] for r in expired.collect()} >= set(months[:2])
    with pytest.raises(LookupError):
        versions.read_version(spark, odd_root, "1999-01")


def test_each_state_is_written_once(spark, odd_root, monkeypatch):
    written, write = [], versions.write_parquet
    monkeypatch.setattr(versions, "write_parquet", lambda rows, *more: written.append(rows) or write(rows, *more))
    assert versions.summary_versions(spark, odd_root).where("rows > 0").count() == len(written)


def test_tags_tell_similar_folders_apart():
    assert source_tag("/data/x-1") != source_tag("/data/x_1") and source_tag("/data/x") == source_tag("data/x/")
