"""Remove word sequences that already stand earlier in the corpus.

A window is WINDOW consecutive words of one document.  Words go if a window that
covers them has the words of an earlier one, in a document of smaller doc_id or
further up in the same one.

To hash every window of the corpus would cost a shuffled row a word.  Instead,
only ANCHOR words are hashed, and only at positions whose remainder modulo PERIOD
is in COVER.  These remainders have every difference modulo PERIOD, so two equal
windows, wherever they start, have such a position in common within their first
PERIOD words, and an anchor there that both have whole.  An anchor found twice
is extended: the windows around it, and no others, are compared over all their words.

Documents are dealt into blocks by doc_id.  A block settles what repeats inside
it and sends each hash once, so no hash has more rows than there are blocks,
however often a passage stands in the corpus.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types

from precis.functions.shipping import ship_by_value
from precis.llm.frames import free_name, read_rows
from precis.llm.words import BASE, mixed, text_bytes

ship_by_value(__name__)

WINDOW = 20
ANCHOR, PERIOD, COVER = 8, 13, (0, 1, 3, 9)
#: Bytes of text in a block; a block is worked on whole.
BLOCK_BYTES = 8_000_000
#: Texts are hashed in slices of about so many bytes.
SLICE_BYTES = 1_000_000
OTHER_BASE = 0xC2B2AE3D27D4EB4F


class Words(NamedTuple):
    """Words of many texts in a row: hash, first and last byte, and where each text's words start."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def words_of(texts: pa.Array) -> Words:
    """The runs of characters other than blanks, tabs and line ends, in the case they have."""
    data, at = text_bytes(texts)
    outside = np.ones(len(data) + 2, bool)
    outside[1:-1] = (data == 32) | ((data >= 9) & (data <= 13))
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    starts = np.flatnonzero(~outside[1:-1] & (outside[:-2] | cut[:-1]))
    ends = np.flatnonzero(~outside[1:-1] & (outside[2:] | cut[1:])) + 1
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, ends, np.zeros(len(at), np.int64))
    longest = int((ends - starts).max())
    powers = np.full(longest, BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    inside = np.flatnonzero(~outside[1:-1])
    length = ends - starts
    begins = np.concatenate([[0], np.cumsum(length)[:-1]])
    place = np.arange(len(inside)) - np.repeat(begins, length)
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    hashes = mixed(np.add.reduceat(values[data[inside]] * powers[place], begins))
    return Words(hashes, starts, ends, np.searchsorted(starts, at))


def run_hash(hashes: np.ndarray, at: np.ndarray, size: int, base: int = BASE) -> np.ndarray:
    """Hash of the ``size`` words from each position on."""
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        out = out * np.uint64(base) + hashes[at + k]
    return mixed(out).view(np.int64)


def versions(docs: list, texts: pa.Array) -> list[int]:
    """For rows that repeat a doc_id: which of its distinct texts, in order, a row has.  Otherwise 0."""
    rows: dict[int, list[int]] = {}
    for i, doc in enumerate(docs):
        rows.setdefault(doc, []).append(i)
    out = [0] * len(docs)
    for several in rows.values():
        if len(several) > 1:
            values = {i: texts[i].as_py() or "" for i in several}
            number = {value: n for n, value in enumerate(sorted(set(values.values())))}
            for i, value in values.items():
                out[i] = number[value]
    return out


class Block:
    """The words of a block's distinct documents, by doc_id and version."""

    def __init__(self, table: pa.Table) -> None:
        docs, texts = table["doc_id"].to_pylist(), table["text"].combine_chunks()
        rows = {(doc, version): i for i, (doc, version) in enumerate(zip(docs, versions(docs, texts))) if doc is not None}
        order = sorted(rows)
        self.docs, self.version = (np.array([key[k] for key in order], np.int64) for k in (0, 1))
        chosen = texts.take(pa.array([rows[key] for key in order], pa.int64()))
        size = text_bytes(chosen)[1]
        cuts = np.unique([0, *np.searchsorted(size, np.arange(0, size[-1], SLICE_BYTES)), len(order)]).tolist()
        parts = [words_of(chosen.slice(a, b - a)) for a, b in zip(cuts, cuts[1:])]
        self.hashes = np.concatenate([np.zeros(0, np.uint64), *[p.hashes for p in parts]])
        n_words = np.concatenate([np.zeros(0, np.int64), *[np.diff(p.first) for p in parts]])
        first = np.concatenate([[0], np.cumsum(n_words)])
        self.text = np.repeat(np.arange(len(order)), n_words)
        self.place = np.arange(len(self.hashes)) - first[self.text]
        self.left = first[self.text + 1] - np.arange(len(self.hashes))

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the block's anchors."""
        at = np.flatnonzero(np.isin(self.place % PERIOD, COVER) & (self.left >= ANCHOR))
        return at, run_hash(self.hashes, at, ANCHOR)


def block_anchors(table: pa.Table) -> pa.Table:
    """Each anchor of the block once."""
    found = np.unique(Block(table).anchors()[1])
    return pa.table({"block": pa.array(np.full(len(found), table["block"][0].as_py()), pa.int32()), "anchor": found})


def block_windows(table: pa.Table, shared: pa.Table) -> pa.Table:
    """Windows around repeated anchors: the first of equal ones to compare with other blocks, the rest as spans to remove.

    ``windows`` is 0 for the former, and for the latter the number of windows in a row.
    """
    if not table.num_rows:
        return WINDOWS_ARROW.empty_table()
    block = Block(table)
    at, anchors = block.anchors()
    _, number, count = np.unique(anchors, return_inverse=True, return_counts=True)
    repeated = np.zeros(len(block.hashes) + PERIOD + 1, np.int64)
    repeated[at[(count[number] > 1) | np.isin(anchors, shared["anchor"].to_numpy())] + 1] = 1
    upto = np.cumsum(repeated)
    start = np.flatnonzero((upto[PERIOD:-1] > upto[:-PERIOD - 1]) & (block.left >= WINDOW))
    one, other = run_hash(block.hashes, start, WINDOW), run_hash(block.hashes, start, WINDOW, OTHER_BASE)
    order = np.lexsort((other, one))
    again = np.zeros(len(start), bool)
    again[order[1:]] = (one[order[1:]] == one[order[:-1]]) & (other[order[1:]] == other[order[:-1]])
    later = start[again]
    text = block.text[later]
    head = np.ones(len(later), bool)
    head[1:] = (np.diff(later) != 1) | (np.diff(text) != 0)
    heads = np.flatnonzero(head)
    spans, length = later[heads], np.diff(np.append(heads, len(later)))
    own = start[~again]
    every = np.concatenate([own, spans])
    text = block.text[every]
    place = block.version[text] << 40 | block.place[every]
    # A span is compared with nothing; what it has for a hash only spreads the spans.
    return pa.table([np.concatenate([one[~again], block.docs[text[len(own):]]]),
                     np.concatenate([other[~again].astype(np.int32), block.place[spans].astype(np.int32)]),
                     place, block.docs[text], np.concatenate([np.zeros(len(own), np.int64), length])], schema=WINDOWS_ARROW)


# Columns that change little from row to row stand together, which compresses the shuffle.
WINDOWS = "one long, other int, place long, doc_id long, windows long"
WINDOWS_ARROW = pa.schema([("one", pa.int64()), ("other", pa.int32()), *[(c, pa.int64()) for c in ("place", "doc_id", "windows")]])


def without_words(text: str, spans: list[tuple[int, int]]) -> tuple[str, int]:
    """``text`` without the words of ``spans`` (first window, windows) and the blanks after them, and how many went."""
    words, data = words_of(pa.array([text])), text.encode()
    edges = np.zeros(len(words.starts) + 1, np.int64)
    for first, windows in spans:
        edges[first] += 1
        edges[first + windows - 1 + WINDOW] -= 1
    gone = np.cumsum(edges)[:-1] > 0
    nexts = np.append(words.starts[1:], len(data))
    change = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    kept, upto = [], 0
    for first, after in zip(change[::2].tolist(), change[1::2].tolist()):
        kept.append(data[upto:int(words.starts[first])])
        upto = int(nexts[after - 1])
    return b"".join([*kept, data[upto:]]).decode(), int(gone.sum())


def without_repeated_passages(docs: DataFrame, removed: str = "n_removed") -> DataFrame:
    """``docs`` with repeated words cut out of ``text``, and the number of words cut in a column named ``removed``.

    All other columns and the blanks between kept words stay as they are.
    Null and empty texts stay.  Rows without doc_id stay whole and do not count
    as earlier documents.  Rows that repeat a doc_id and its text are one
    document and are cut alike; different texts of one doc_id come in the order
    of their characters.  An empty table gives an empty one.
    """
    block = free_name(docs, "block")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(docs.sparkSession.sparkContext.defaultParallelism, -(-size // BLOCK_BYTES))
    of_block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")
    rows = docs.withColumn(block, of_block)  # all three uses of the documents read one shuffle of them

    def plain(table: pa.Table) -> pa.Table:
        names = {c.lower(): c for c in table.column_names}
        return pa.table({"block": table[block], "doc_id": table[names["doc_id"]].cast(pa.int64()),
                         "text": table[names["text"]].cast(pa.large_string())})

    def cut(table: pa.Table, spans: pa.Table) -> pa.Table:
        texts, removals = plain(table), {}
        for doc, place, windows in zip(*(spans[c].to_pylist() for c in ("doc_id", "place", "windows"))):
            removals.setdefault((doc, place >> 40), []).append((place & (1 << 40) - 1, windows))
        docs, values = texts["doc_id"].to_pylist(), texts["text"].to_pylist()
        counts = [0] * len(docs)
        for i, key in enumerate(zip(docs, versions(docs, texts["text"]))):
            if key in removals:
                values[i], counts[i] = without_words(values[i], removals[key])
        at = [c.lower() for c in table.column_names].index("text")
        field = table.schema.field(at)
        return (table.set_column(at, field, pa.array(values, field.type)).drop_columns(block)
                .append_column(removed, pa.array(counts, pa.int64())))

    anchors = rows.groupBy(block).applyInArrow(lambda t: block_anchors(plain(t)), "block int, anchor long")
    shared = (anchors.withColumn("blocks", F.count("*").over(Window.partitionBy("anchor")))
              .where("blocks > 1").select("block", "anchor"))
    windows = (rows.groupBy(block).cogroup(shared.groupBy("block"))
               .applyInArrow(lambda t, s: block_windows(plain(t), s), WINDOWS))
    first = F.min("doc_id").over(Window.partitionBy("one", "other", F.col("windows") > 0))
    gone = (windows.withColumn("first", first).where("windows > 0 or doc_id > first")
            .select(of_block.alias("block"), "doc_id", "place", F.greatest("windows", F.lit(1)).alias("windows")))
    schema = types.StructType([*docs.schema, types.StructField(removed, types.LongType())])
    return rows.groupBy(block).cogroup(gone.groupBy("block")).applyInArrow(cut, schema)


def deduplicated_words(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, n_words, n_removed and the digest of the kept words, for every document below ``root``."""
    cut = without_repeated_passages(read_rows(spark, root, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    n_kept = F.when(kept == "", 0).otherwise(F.length(kept) - F.length(F.replace(kept, F.lit(" "), F.lit(""))) + 1)
    return cut.select("doc_id", (n_kept + F.col("n_removed")).cast("long").alias("n_words"), "n_removed",
                      F.sha2(kept, 256).alias("kept_sha256"))
