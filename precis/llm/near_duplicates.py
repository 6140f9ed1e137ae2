"""Near-duplicate documents: MinHash signatures in an inverted list join.

A document is the set of its distinct five-word shingles.  Two documents are
linked when the intersection of their sets is at least ``percent`` hundredths
of the union; linked documents, and documents linked through others, form a
group, and the document with the smallest id stands for it.

1. Every set gets a signature of COORDINATES minimum values.  Documents with
   one and the same set become one representative at once, so copies of a
   text cost one row from here on.
2. Representatives are posted under each (coordinate, value) pair of the first
   few coordinates.  Lists of one member end here.
3. Inside a list, equal coordinates are counted between members.  A pair that
   already met in the list of an earlier coordinate is skipped, and pairs
   with too few equal coordinates are dropped.
4. Members with a remaining pair are compared on their full sets.  Each list
   yields at most one link per member, a spanning forest of its links.
5. The links are joined into groups by repeated minimum steps, all in Spark.

A long list is cut into blocks, and each pair of blocks is a task's unit of
its own, so no list has to fit into one task.  How many coordinates are posted,
and how many have to be equal, follows from ``percent``: a pair that is just
similar enough shares no posted coordinate with a chance of UNPOSTED at most,
and has too few equal ones with a chance of UNMATCHED at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precis.functions.shipping import ship_by_value
from precis.llm.frames import free_name, ids_and_text, read_rows, runs, slices, stored
from precis.llm.words import mixed, shingle_sets

ship_by_value(__name__)

COORDINATES = 128
UNPOSTED = 1.2e-5
UNMATCHED = 1.1e-6
PERCENT = 85
#: A unit of comparison holds about twice as many members, or shingles, at most.
BLOCK_MEMBERS = 1024
BLOCK_SHINGLES = 1_500_000


def posted_coordinates(percent: int) -> int:
    """How many coordinates to post, so that similar pairs meet in a list."""
    return next((n for n in range(1, COORDINATES) if (1 - percent / 100) ** n <= UNPOSTED), COORDINATES)


def least_matches(percent: int) -> int:
    """How many coordinates of similar pairs are equal at least."""
    same, fewer = percent / 100, 0.0
    for n in range(COORDINATES):
        fewer += comb(COORDINATES, n) * same ** n * (1 - same) ** (COORDINATES - n)
        if fewer > UNMATCHED:
            return n
    return COORDINATES


def signatures(n_posted: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from signed_rows(batches, n_posted)
    return run


def signed_rows(batches: Iterator[pa.RecordBatch], n_posted: int) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to set size, two hashes of the whole set, the posted minima and a byte of each minimum."""
    factors = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in slices(batches, "text"):
        values, starts = shingle_sets(batch.column("text"))
        full = np.flatnonzero(np.diff(starts))
        at = starts[:-1][full]
        minima = np.zeros((batch.num_rows, COORDINATES), dtype=np.uint64)
        sums = np.zeros((2, batch.num_rows), dtype=np.uint64)
        if len(full):
            for k, factor in enumerate(factors):
                minima[full, k] = np.minimum.reduceat(values * factor, at)
            for k in range(2):
                sums[k, full] = np.add.reduceat(mixed(values + factors[k]), at)
        posted = mixed(minima[:, :n_posted] + np.arange(n_posted, dtype=np.uint64)).astype(np.int64)
        sketch = mixed(minima).astype(np.uint8)
        yield pa.record_batch([
            batch.column("doc_id"), pa.array(np.diff(starts)), *(pa.array(s.astype(np.int64)) for s in sums),
            pa.ListArray.from_arrays(pa.array(np.arange(0, posted.size + 1, n_posted, dtype=np.int32)), pa.array(posted.ravel())),
            pa.array([row.tobytes() for row in sketch], pa.binary()),
        ], ["doc_id", "n_shingles", "set_a", "set_b", "posted", "sketch"])


SIGNATURE = "doc_id long, n_shingles long, set_a long, set_b long, posted array<long>, sketch binary"


def comparable(unit: pa.Table) -> np.ndarray:
    """Block of each row, or None when the unit compares the rows of one block with each other."""
    return np.zeros(0) if unit["low"][0].as_py() == unit["high"][0].as_py() else unit["block"].to_numpy()


def partners(unit: pa.Table, matches: int) -> np.ndarray:
    """Which members of a list have a partner with enough equal coordinates that they did not meet before."""
    n = unit.num_rows
    sketch = np.frombuffer(b"".join(unit["sketch"].to_pylist()), dtype=np.uint8).reshape(n, COORDINATES)
    posted = np.array(unit["posted"].to_pylist(), dtype=np.int64).reshape(n, -1)[:, :unit["coordinate"][0].as_py()]
    blocks = comparable(unit)
    found = np.zeros(n, dtype=bool)
    for i in range(n - 1):
        fits = (sketch[i + 1:] == sketch[i]).sum(axis=1) >= matches
        if len(blocks):
            fits &= blocks[i + 1:] != blocks[i]
        if posted.shape[1] and fits.any():
            fits &= ~(posted[i + 1:] == posted[i]).any(axis=1)
        if fits.any():
            found[i] = True
            found[i + 1:] |= fits
    return found


def members_with_partners(matches: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in runs(batches, ["list", "low", "high"]):
            if unit.num_rows > 1 and (found := partners(unit, matches)).any():
                kept = unit.select(["list", "low", "high", "block", "doc_id"]).filter(pa.array(found))
                yield from kept.combine_chunks().to_batches()
    return run


def links_of(unit: pa.Table, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between the texts of a unit, counted shingle by shingle."""
    ids = unit["doc_id"].to_pylist()
    values, starts = shingle_sets(unit["text"].combine_chunks())
    sizes = np.diff(starts)
    owner = np.repeat(np.arange(len(ids)), sizes)
    order = np.argsort(values, kind="stable")
    holders = owner[order]
    ordered = values[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    length = np.diff(np.concatenate([first, [len(ordered)]]))
    term = np.empty(len(values), dtype=np.int64)
    term[order] = np.repeat(np.arange(len(first)), length)
    blocks = comparable(unit)
    group = np.arange(len(ids))
    for i in range(len(ids)):
        terms = term[starts[i]:starts[i + 1]]
        terms = terms[length[terms] > 1]
        if not len(terms):
            continue
        n = length[terms]
        at = np.repeat(first[terms] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        shared = np.bincount(holders[at], minlength=len(ids))
        linked = 100 * shared >= percent * (sizes + sizes[i] - shared)
        if len(blocks):
            linked &= blocks != blocks[i]
        linked[i] = True
        joined = np.unique(group[linked])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    least: dict[int, int] = {}
    for g, doc in zip(group.tolist(), ids):
        least[g] = min(doc, least.get(g, doc))
    return [(doc, least[g]) for g, doc in zip(group.tolist(), ids) if doc != least[g]]


def confirmed_links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in runs(batches, ["list", "low", "high"]):
            if unit.num_rows > 1 and (links := links_of(unit, percent)):
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*links)], ["a", "b"])
    return run


def groups_of(links: DataFrame) -> DataFrame:
    """(doc_id, component_id): the smallest id that each end of the links (a, b) can reach.

    Every step hangs the larger neighbours of a node, then the node's smaller
    ones, on its smallest neighbour, until the links are stars and stay so.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(),
                   "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(smaller.union(least.select("a", "m")).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id"))
        before = now


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    A text of fewer than five words is one shingle; a null text, or one
    without words, has none and belongs to nothing but itself.  Rows that
    repeat a doc_id are one document and share its group.  A row without
    doc_id is kept and has no component_id.  Other columns are not read.
    """
    docs = ids_and_text(docs)
    signed = stored(docs.mapInArrow(signatures(posted_coordinates(percent)), SIGNATURE), "signatures")
    sets = ["set_a", "set_b", "n_shingles"]
    same = (signed.where("n_shingles > 0 and doc_id is not null").groupBy(*sets)
            .agg(F.min("doc_id").alias("first_id")))
    first = signed.join(same, sets).where("doc_id = first_id").drop("first_id", "set_a", "set_b")

    posts = first.select("doc_id", "n_shingles", F.posexplode("posted").alias("coordinate", "list"))
    lists = (posts.groupBy("list").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size")).where("n > 1")
             .select("list", F.ceil(F.greatest(F.col("n") / BLOCK_MEMBERS, F.col("size") / BLOCK_SHINGLES))
                     .cast("int").alias("n_blocks")))
    block = F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")).cast("int")
    units = (posts.join(lists, "list").select("list", "doc_id", "coordinate", "n_blocks", block.alias("block"))
             .withColumn("other", F.explode(F.expr("sequence(0, n_blocks - 1)")))
             .select("list", "doc_id", "coordinate", "block", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high")))
    unit = ["list", "low", "high"]
    paired = (units.join(first.select("doc_id", "posted", "sketch"), "doc_id")
              .repartition(*unit).sortWithinPartitions(*unit)
              .mapInArrow(members_with_partners(least_matches(percent)), "list long, low int, high int, block int, doc_id long"))
    links = (stored(paired, "pairs").join(docs, "doc_id")
             .repartition(*unit).sortWithinPartitions(*unit)
             .mapInArrow(confirmed_links(percent), "a long, b long"))
    groups = groups_of(links)
    component = F.coalesce("component_id", "first_id", "doc_id")
    return (signed.join(same, sets, "left")
            .join(groups.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def without_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, every column as it was."""
    dropped = near_duplicates(docs, percent).where("not kept").select(F.col("doc_id").alias(free_name(docs, "dropped")))
    return docs.join(dropped, docs["doc_id"] == dropped[dropped.columns[0]], "left_anti")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document below ``root``."""
    return near_duplicates(read_rows(spark, root, "documents"))
