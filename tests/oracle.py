"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["summaries", "prompts", "text_catalog", "fold_predictions", "epoch_predictions", "run_metrics", "checkpoints",
          "search_trials", "token_states", "stop_words", "word_freq", "gazetteer", "ensemble_weights"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, datetime.datetime):
        return pd.Timestamp(v).tz_localize(None) if v.tzinfo else pd.Timestamp(v)
    return v


def _sort_key(v):
    if isinstance(v, float):
        return (v is None, f"{v:.4f}")
    if isinstance(v, tuple):
        return (False, str(tuple(_sort_key(x) for x in v)))
    return (v is None, str(v))


def rows(records) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple(_sort_key(x) for x in r))


def close(a, b) -> bool:
    """Equal values; floats equal within 1e-9 relative or absolute."""
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list[tuple]:
    return rows([tuple(r) for r in df.collect()])


def duck_rows(root: str, sql: str, columns: list[str]) -> list[tuple]:
    pdf = duck(root, sql)[columns]
    return rows(pdf.astype(object).where(pdf.notna(), None).itertuples(index=False, name=None))


def assert_same(df, root: str, sql: str) -> None:
    got = spark_rows(df)
    want = duck_rows(root, sql, df.columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not close(g, w)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
