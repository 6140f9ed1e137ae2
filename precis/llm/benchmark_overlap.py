"""Find documents that hold benchmark items, also with their passages reordered.

An item leaks into a document when common passages of MIN_MATCH words or more
cover at least COVERAGE of the item's words.  Greedy string tiling finds the
passages: the longest common runs of words are marked first, and marked words
take part in no other match, so passages count in any order but only once.

Documents and items meet through seeds, the hashes of MIN_MATCH words in a
row: Spark joins the seeds of both sides, and a pair is tiled, on the places
that share one, only if its seeds can cover enough of the item.  A table of
2**FILTER_BITS bits, whatever the size of the benchmark, keeps most other
seeds of the documents out of the join.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precis.functions.shipping import ship_by_value
from precis.llm.frames import free_name, ids_and_text, read_rows, slices, stored
from precis.llm.words import shingle_hashes, word_hashes

ship_by_value(__name__)

MIN_MATCH = 5
COVERAGE = 0.8
FILTER_BITS = 22
MODULUS = (1 << 61) - 1
FACTOR = 1_000_003


def rolled(words: list[int], free: list[bool], size: int) -> Iterator[tuple[int, int]]:
    """(position, Karp-Rabin hash) of every run of ``size`` words that are all free."""
    top = pow(FACTOR, size, MODULUS)
    value, length = 0, 0
    for i, word in enumerate(words):
        if not free[i]:
            value, length = 0, 0
            continue
        value = (value * FACTOR + word) % MODULUS
        length += 1
        if length > size:
            value = (value - words[i - size] * top) % MODULUS
        if length >= size:
            yield i - size + 1, value


def tiles(item: list[int], text: list[int], least: int = MIN_MATCH, free: list[bool] | None = None) -> list[tuple[int, int, int]]:
    """Greedy string tiling: (position in item, position in text, length), longest first.

    ``free`` marks the words of ``text`` that may take part; all by default.
    """
    open_item, open_text = [True] * len(item), list(free) if free else [True] * len(text)
    found: list[tuple[int, int, int]] = []
    size = max(least, len(item) // 2)
    while True:
        places = defaultdict(list)
        for at, value in rolled(item, open_item, size):
            places[value].append(at)
        matches = []
        for t, value in rolled(text, open_text, size):
            for p in places.get(value, ()):
                if p and t and open_item[p - 1] and open_text[t - 1] and item[p - 1] == text[t - 1]:
                    continue  # part of the match that starts one word earlier
                n = 0
                while (p + n < len(item) and t + n < len(text) and open_item[p + n] and open_text[t + n]
                       and item[p + n] == text[t + n]):
                    n += 1
                if n >= size:
                    matches.append((-n, p, t))
        again = False
        for n, p, t in sorted(matches):
            n = -n
            if all(open_item[p:p + n]) and all(open_text[t:t + n]):
                open_item[p:p + n] = open_text[t:t + n] = [False] * n
                found.append((p, t, n))
            else:
                again = True  # what an overlap left of the match may still be long enough
        if not again:
            if size == least:
                return found
            size = max(least, size // 2)


def longs(values: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's signed numbers."""
    return values.view(np.int64)


def item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task code: word hashes and seeds of every item that has words; ``size`` is the number of words in its seeds."""
    for batch in slices(batches, "text"):
        words, first = word_hashes(batch.column("text"))
        rows = []
        for row, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
            if b > a:
                size = min(MIN_MATCH, b - a)
                seeds, _ = shingle_hashes(words[a:b], np.array([0, b - a]), size)
                rows.append((batch.column("item")[row], batch.column("item_id")[row], size, longs(words[a:b]), longs(seeds)))
        if rows:
            types = (pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            yield pa.record_batch([pa.array([v.as_py() if isinstance(v, pa.Scalar) else v for v in c], t) for c, t in zip(zip(*rows), types)],
                                  ["item", "item_id", "size", "words", "seeds"])


def document_seeds(packed: np.ndarray, sizes: list[int]):
    """Task code: the seeds of documents that pass the filter, with their place and word hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(packed).astype(bool)
        for batch in slices(batches, "text"):
            words, first = word_hashes(batch.column("text"))
            for size in sizes:
                seeds, starts = shingle_hashes(words, first, size)
                hits = np.flatnonzero(wanted[(seeds >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
                rows = np.searchsorted(starts, hits, side="right") - 1
                whole = np.diff(first)[rows] >= size
                hits, rows = hits[whole], rows[whole]
                if not len(hits):
                    continue
                at = hits - starts[rows]
                found = longs(words[(first[rows] + at)[:, None] + np.arange(size)].ravel())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(hits) + 1) * size, pa.int32()), pa.array(found))
                picked = pa.array(rows)
                yield pa.record_batch([batch.column("doc_id").take(picked), batch.column("text_key").take(picked), pa.array(at, pa.int32()),
                                       pa.array(np.full(len(hits), size), pa.int32()), pa.array(longs(seeds[hits])), lists],
                                      ["doc_id", "text_key", "at", "size", "seed", "found"])
    return run


def covered_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task code: tile each (document, item) pair on the places that share a seed."""
    for batch in batches:
        shares = []
        for size, item, places in zip(*[batch.column(c).to_pylist() for c in ("size", "words", "places")]):
            low, high = min(p["at"] for p in places), max(p["at"] for p in places)
            text, free = [0] * (high - low + size), [False] * (high - low + size)
            for p in places:
                text[p["at"] - low:p["at"] - low + size] = p["found"]
                free[p["at"] - low:p["at"] - low + size] = [True] * size
            shares.append(sum(n for _, _, n in tiles(item, text, size, free)) / len(item))
        yield pa.record_batch([batch.column("doc_id"), batch.column("item_id"), pa.array(shares, pa.float64())], ["doc_id", "item_id", "covered"])


def leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """(doc_id, item_id, covered): benchmark items that a document holds.

    An item of fewer than MIN_MATCH words leaks when its whole sequence
    occurs.  Null or empty items and texts match nothing.
    """
    docs = ids_and_text(docs).where("doc_id is not null").withColumn("text_key", F.xxhash64("text"))
    benchmark = (benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null").distinct()
                 .withColumn("item", F.xxhash64("item_id", "text")))
    items = stored(benchmark.mapInArrow(item_seeds, "item long, item_id long, size int, words array<long>, seeds array<long>"), "benchmark_items")
    seeds = items.select("item", "size", F.explode("seeds").alias("seed")).groupBy("item", "size", "seed").agg(F.count("*").alias("times"))
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())
    if not sizes:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, covered double")
    wanted = np.zeros(1 << FILTER_BITS, dtype=bool)
    # At most one number for each bit of the filter reaches the driver.
    wanted[seeds.select(F.shiftrightunsigned("seed", 64 - FILTER_BITS).cast("int").alias("bit")).distinct().toArrow()["bit"].to_numpy()] = True
    places = docs.mapInArrow(document_seeds(np.packbits(wanted), sizes),
                             "doc_id long, text_key long, at int, size int, seed long, found array<long>")
    most = F.aggregate("shared", F.lit(0).cast("long"), lambda total, s: total + s["times"]) * F.col("size")
    pairs = (places.join(seeds, ["seed", "size"]).groupBy("doc_id", "text_key", "item")
             .agg(F.collect_set(F.struct("at", "found")).alias("places"), F.collect_set(F.struct("seed", "times")).alias("shared"))
             .join(items.drop("seeds"), "item").where(most >= coverage * F.size("words")))
    return (pairs.select("doc_id", "item_id", "size", "words", "places")
            .mapInArrow(covered_shares, "doc_id long, item_id long, covered double").where(F.col("covered") >= coverage))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, kept, n_items, item_ids and covered (of the item covered best) for each row of ``docs``.

    Rows that repeat a doc_id are one document and share its verdict; a row
    without doc_id is kept.
    """
    found = (leaks(docs, benchmark).groupBy("doc_id")
             .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("covered").alias("covered")))
    return (docs.select("doc_id").join(found, "doc_id", "left")
            .select("doc_id", F.col("item_ids").isNull().alias("kept"),
                    F.coalesce(F.size("item_ids"), F.lit(0)).alias("n_items"), "item_ids", "covered"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, every column as it was."""
    name = free_name(docs, "leaking")
    found = leaks(docs, benchmark).select(F.col("doc_id").alias(name)).distinct()
    return docs.join(found, docs["doc_id"] == found[name], "left_anti")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark overlap of every document below ``root``."""
    return contamination(read_rows(spark, root, "documents"), read_rows(spark, root, "benchmark"))
