"""Jobs run twice, on several inputs and in other time zones; configurations that only look like JSON."""

from __future__ import annotations

import pytest

from precis.plans import ingest, text, training_logs


@pytest.mark.parametrize("job", [ingest.summary_ingest])
def test_results_stay_readable_after_later_runs(spark, root, odd_root, job):
    first, other, again = job(spark, root), job(spark, odd_root), job(spark, root)
    assert first.count() == again.count() > 0
    assert other.count() > 0


def test_arrival_days_do_not_depend_on_the_session_zone(spark, root):
    days = {}
    for zone in ("UTC", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            days[zone] = sorted(map(tuple, text.late_arrival_report(spark, root).select("ingest_day", "rows").collect()))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert days["UTC"] == days["America/Los_Angeles"]


def test_configurations_are_parsed_as_json(spark):
    """The texts are made up: wrong quotes, text after the object, a nested metric, a leading line break."""
    texts = ["{'best_metric': 0.5}", '{"best_metric": 0.5} xyz', '{"best_metric": 0.5, "prev": {"best_metric": "0.6"}}',
             '\n{"best_metric": 2, "best_epoch": 3}', '{"best_metric": "0.5", "best_epoch": 1.5}', "[1]", "", None,
             '{"best_metric": 0.5}, {}']
    rows = [(str(i), "r", 1, 0, t) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "checkpoint_path string, run_id string, model_id int, fold int, config_json string")
    got = {int(r[0]): tuple(r)[4:] for r in training_logs.parsed_configs(table).collect()}
    none = (False, None, None)
    assert got == {0: none, 1: none, 2: (True, 0.5, None), 3: (True, 2.0, 3), 4: (True, None, None), 5: none, 6: none,
                   7: none, 8: none}
