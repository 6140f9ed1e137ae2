"""Helpers shared by the corpus operators."""

from __future__ import annotations

import sys
import types
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precis.functions.shipping import ship_by_value
from precis.session import work_dir

ship_by_value(__name__)

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and return the stored rows.

    The folder is new for every call, so a stored table never changes under a
    reader, and a lost executor costs a re-read instead of a re-computation.
    """
    path = f"{work_dir(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` bears the name (in any case)."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``; its session now hands texts to Python in batches of 4 MB, not 64 MB.

    Each task holds a batch several times over, on both sides.  A session
    with a setting of its own keeps it.
    """
    conf = docs.sparkSession.conf
    if conf.get(BATCH_BYTES) == f"{64 << 20}b":
        conf.set(BATCH_BYTES, "4m")
    return docs


def ids_and_text(docs: DataFrame) -> DataFrame:
    """The two columns that operators compute on; null text reads as empty."""
    return in_small_batches(docs).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``most_bytes`` of text, one row at least.

    Array code needs a multiple of the text's size, so this bounds a task's memory.
    """
    for batch in batches:
        size = max(1, batch.column(column).nbytes)
        step = max(1, min(batch.num_rows, batch.num_rows * most_bytes // size))
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows of equal ``keys`` as one table each; the input is sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = list(zip(*[batch.column(k).to_pylist() for k in keys]))
        start = 0
        for i, value in enumerate(values):
            if value != last:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, start, last = [], i, value
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def once_per_process(key: object, make: Callable[[], object]) -> object:
    """``make()``, called once in each Python worker and kept for its later tasks.

    Functions travel by value and get new globals for each task, so what
    should outlive a task is kept in a module of its own.
    """
    store = sys.modules.setdefault("_corpus_worker_store", types.ModuleType("_corpus_worker_store")).__dict__
    if key not in store:
        store[key] = make()
    return store[key]
