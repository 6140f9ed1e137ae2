"""The trie of all conversations: which openings they share and what sharing them saves.

A node is a sequence of first turns that some conversation has; the root is the
empty one.  Every turn is known by a 128-bit hash of its role and text.  Spark
sorts the conversations by these hashes and deals them out in ranges, so the
members of a node stand next to each other.

Within a range, the hashes become a matrix with a row for each conversation, its
missing turns padded.  Sorted row by row, a node begins where a row differs from
the one before in this column or any earlier one.  Sums over the rows between
two such places give a node's figures, with no walk through a tree: each row
carries what it adds to all nodes it belongs to.

A range also gets the last conversation before it and the first one after it, which count for
nothing but show whether a node goes on there.  Only such nodes are put together
across ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from precis.functions.shipping import ship_by_value
from precis.llm.frames import stored

ship_by_value(__name__)

RANGE_TURNS = 500_000
#: Cells of a padded matrix; more turns take several matrices side by side.
MATRIX_CELLS = 4_000_000
ROOT = b"\0" * 16
FIGURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
PARTS = ("key binary, parent_key binary, shard int, depth long, conv_id long, parent_conv_id long, "
         "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, ends array<long>")
PARTS_ARROW = pa.schema([("key", pa.binary()), ("parent_key", pa.binary()), ("shard", pa.int32()),
                         *[(c, pa.int64()) for c in ("depth", "conv_id", "parent_conv_id", *FIGURES)],
                         ("ends_sha256", pa.string()), ("ends", pa.list_(pa.int64()))])


def turn_sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, ids, sizes): hash and UTF-8 bytes of each turn, in order, after an entry for the root."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    known = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select("conv_id", F.struct("turn", known.alias("id"), F.octet_length(text).cast("long").alias("size")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    every = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return every.select(F.col("conv_id").cast("long").alias("conv_id"),
                        F.concat(F.array(F.lit(bytearray(ROOT))), F.col("t.id")).alias("ids"),
                        F.concat(F.array(F.lit(0).cast("long")), F.col("t.size")).alias("sizes"))


def in_ranges(sequences: DataFrame) -> DataFrame:
    """``sequences`` in ranges of their order, each with its neighbours' nearest rows marked ``real = false``."""
    spark = sequences.sparkSession
    turns = sequences.agg(F.sum(F.size("ids"))).first()[0] or 0
    ranges = max(spark.sparkContext.defaultParallelism, -(-turns // RANGE_TURNS))
    dealt = stored(sequences.repartitionByRange(ranges, "ids", "conv_id").withColumn("shard", F.spark_partition_id()), "trie-ranges")
    row = F.struct("ids", "conv_id", "sizes")
    ends = dealt.groupBy("shard").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    # One row for each range.
    by_shard = Window.orderBy("shard")
    near = (ends.select("shard", F.array(F.lag("last").over(by_shard), F.lead("first").over(by_shard)).alias("near"))
            .select("shard", F.explode("near").alias("r")).where("r is not null"))
    near = near.select("r.conv_id", "r.ids", "r.sizes", "shard", F.lit(False).alias("real"))
    return dealt.withColumn("real", F.lit(True)).unionByName(near)


class Sequences:
    """The conversations of one range, sorted."""

    def __init__(self, table: pa.Table) -> None:
        ids, sizes = table["ids"].combine_chunks(), table["sizes"].combine_chunks()
        self.conv = table["conv_id"].to_numpy()
        self.real = table["real"].to_numpy(zero_copy_only=False)
        offsets = ids.offsets.to_numpy()
        self.first, self.length = offsets[:-1] - offsets[0], np.diff(offsets)
        self.ids = np.array(ids.flatten().to_pylist(), dtype="S16")
        self.sizes = sizes.flatten().to_numpy()
        self.numbers = np.unique(self.ids, return_inverse=True)[1] + 1
        self.width = max(1, min(int(self.length.max()), MATRIX_CELLS // len(self.conv)))

    def matrix(self, rows: np.ndarray, start: int) -> np.ndarray:
        """Turn numbers of ``rows`` from depth ``start`` on, 0 after a conversation's last turn."""
        column = start + np.arange(self.width)
        at = np.minimum(self.first[rows, None] + column, len(self.numbers) - 1)
        return np.where(column < self.length[rows, None], self.numbers[at], 0)

    def order(self) -> np.ndarray:
        """Rows by their turns and then conv_id; the last columns are sorted first."""
        order = np.argsort(self.conv, kind="stable")
        for start in reversed(range(0, int(self.length.max()), self.width)):
            reach = self.length[order] > start
            rows = order[reach]
            order = np.concatenate([order[~reach], rows[np.lexsort(self.matrix(rows, start).T[::-1])]])
        return order

    def changes(self) -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each matrix: its first depth, its rows, where it holds turns, and where a node begins."""
        out, rows = [], self.order()
        node = np.zeros(len(rows), np.int64)
        for start in range(0, int(self.length.max()), self.width):
            reach = self.length[rows] > start
            rows, node = rows[reach], node[reach]
            matrix = self.matrix(rows, start)
            new = np.ones(matrix.shape, bool)
            new[1:] = matrix[1:] != matrix[:-1]
            new[1:, 0] |= node[1:] != node[:-1]
            new = np.logical_or.accumulate(new, axis=1)
            out.append((start, rows, matrix > 0, new))
            node = np.cumsum(new[:, -1])
        return out


def prefix_keys(ids: np.ndarray) -> list[bytes]:
    """A key for each prefix of a sequence."""
    digest, keys = blake2b(digest_size=16), []
    for one in ids.tolist():
        digest.update(one.ljust(16, b"\0"))
        keys.append(digest.digest())
    return keys


def listed(conv_ids: np.ndarray) -> bytes:
    return ",".join(map(str, conv_ids.tolist())).encode()


def range_nodes(table: pa.Table) -> pa.Table:
    """The nodes of one range.  Those that go on in another range have a key and the list of conversations that end there."""
    seq, shard = Sequences(table), table["shard"][0].as_py()
    n, real, conv, no_ends = len(seq.conv), seq.real, seq.conv, sha256().hexdigest()
    saved, leaf, child, parent, parent_open = (np.zeros(n, np.int64) for _ in range(5))
    blocks = seq.changes()
    first, last = blocks[0][1][[0, -1]]
    keys = [None, *[None if real[row] else prefix_keys(seq.ids[seq.first[row]:seq.first[row] + seq.length[row]]) for row in (first, last)]]
    found, waiting = [], None
    for start, rows, inside, new in reversed(blocks):
        # A conversation ends in a leaf, and counts it, unless the next one has all its turns.
        final = seq.length[rows] - 1 - start
        here = np.flatnonzero(final < seq.width)
        follows = np.vstack([new[1:], np.ones((1, seq.width), bool)])
        leaf[rows[here]] = follows[here, final[here]]
        for column in reversed(range(seq.width)):
            held, begins, depth = inside[:, column], new[:, column], start + column
            if not held.any():
                continue
            at, node = np.flatnonzero(begins), np.cumsum(begins) - 1
            size = seq.sizes[np.minimum(seq.first[rows] + depth, len(seq.sizes) - 1)]
            saved[rows] += np.where(held & ~begins, size, 0)
            counts = real[rows].astype(np.int64)
            least = np.minimum.reduceat(np.where(real[rows], conv[rows], np.iinfo(np.int64).max), at)
            opened = np.zeros(len(at), np.int64)
            for side, row, number in ((1, first, 0), (2, last, len(at) - 1)):
                if keys[side] is not None and rows[0 if side == 1 else -1] == row:
                    opened[number] = side
            figures = [np.add.reduceat(v * counts, at) for v in (counts, child[rows], leaf[rows], saved[rows])]
            parent[rows], parent_open[rows] = least[node], opened[node]
            if waiting is not None:  # the nodes one turn deeper
                waiting["parent"], waiting["parent_open"] = parent[waiting["row"]], parent_open[waiting["row"]]
            stops = (seq.length[rows] == depth + 1) & real[rows]
            bounds = np.append(at, len(rows))
            kept = held[at] & (figures[0] > 0)
            some = np.add.reduceat(stops.astype(np.int64), at)
            ends = [conv[rows[a:b][stops[a:b]]] if s else conv[:0]
                    for a, b, s in zip(bounds[:-1][kept].tolist(), bounds[1:][kept].tolist(), some[kept].tolist())]
            waiting = {"depth": depth, "row": rows[at[kept]], "conv": least[kept], "open": opened[kept], "ends": ends,
                       "figures": [f[kept] for f in figures], "parent": None, "parent_open": np.zeros(kept.sum(), np.int64)}
            found.append(waiting)
            child[rows] = held & begins
    parts = []
    for f in found:
        depth, is_open = f["depth"], f["open"].tolist()
        parts.append(pa.table([
            [keys[side][depth] if side else None for side in is_open],
            [keys[side][depth - 1] if side else None for side in f["parent_open"].tolist()],
            pa.array(np.full(len(is_open), shard)), pa.array(np.full(len(is_open), depth)), f["conv"],
            pa.nulls(len(is_open)) if f["parent"] is None else f["parent"], *f["figures"],
            [None if side else sha256(listed(e)).hexdigest() if len(e) else no_ends for side, e in zip(is_open, f["ends"])],
            [e if side else None for side, e in zip(is_open, f["ends"])]], names=PARTS_ARROW.names).cast(PARTS_ARROW))
    return pa.concat_tables(parts)


def joined_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put together the parts of nodes that several ranges hold; they come by key and range."""
    node, digest = None, None

    def finished() -> pa.RecordBatch:
        whole = node | {"ends": None, "ends_sha256": digest.hexdigest()}
        return pa.RecordBatch.from_pylist([whole], PARTS_ARROW)

    for batch in batches:
        for i, part in enumerate(batch.drop_columns("ends").to_pylist()):
            ends = batch.column("ends")[i].values
            if node is None or part["key"] != node["key"]:
                if node is not None:
                    yield finished()
                node, digest, comma = part, sha256(), b""
            else:
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                for c in FIGURES:
                    node[c] += part[c]
            if len(ends):
                digest.update(comma + listed(ends.to_numpy()))
                comma = b","
    if node is not None:
        yield finished()


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    conv_id is the smallest conversation that begins so, and with depth names the
    node; parent_conv_id names the node one turn shorter.  n_convs counts the
    conversations, n_children the nodes one turn longer, n_leaves the nodes below
    that none continues.  saved_tokens is the bytes of text that need not be kept
    or computed again if each node below is held once.  ends_sha256 is the digest of
    the conversations that end here, as a list in ascending order.

    ``turns`` needs conv_id, turn, role and text; null roles and texts are empty,
    turns without a number come first, and those of equal number are ordered by
    a hash of their content.  Conversations of ``conversations`` (conv_id) count
    even without turns.  Rows without conv_id are left out; no conversations
    give no nodes.
    """
    parts = stored(in_ranges(stored(turn_sequences(turns, conversations), "trie-sequences"))
                   .groupBy("shard").applyInArrow(range_nodes, PARTS), "trie-parts")
    # At most two nodes of each depth and range.
    joined = stored(parts.where("key is not null").repartition("key").sortWithinPartitions("key", "shard")
                    .mapInArrow(joined_parts, PARTS), "trie-joined")
    parents = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("true_parent"))
    nodes = parts.where("key is null").unionByName(joined).join(parents, "parent_key", "left")
    return nodes.select("conv_id", "depth", F.coalesce("true_parent", "parent_conv_id").alias("parent_conv_id"), *FIGURES, "ends_sha256")
