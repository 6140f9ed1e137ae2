"""Remove multi-line passages that earlier documents already hold.

Texts are cut into chunks of lines.  A rolling hash over the hashes of the
last two lines decides where a chunk ends, so the same lines are cut in the
same places wherever they stand, and after an inserted line the cuts fall into
step again within a few lines.  A line of PASSAGE_WORDS or more is a passage by itself
and always a chunk of its own.  Chunks are grouped by their bytes over all
documents; the document with the smallest id keeps a chunk, and so does its
first place there, and every other place loses the lines.

Lines of a passage that share a chunk with lines around it would stay, so
runs of lines are matched as well: from each line on, and up to each line, the
shortest run of PASSAGE_WORDS.  Whatever stands around a repeated passage, the
runs inside it repeat too, and together they cover all its lines.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from hashlib import blake2b
from itertools import accumulate

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precis.functions.shipping import ship_by_value
from precis.llm.frames import free_name, ids_and_text, read_rows, slices

ship_by_value(__name__)

PASSAGE_WORDS = 50
#: One place between lines in so many is a boundary.
SPACING = 2
#: Runs of lines are hashed by a polynomial over the hashes of their lines.
MODULUS = (1 << 127) - 1
FACTOR = 0x9E3779B97F4A7C15F39CC0605CEDC835


def is_passage(line: bytes) -> bool:
    """Whether a line has PASSAGE_WORDS words."""
    return len(line.split()) >= PASSAGE_WORDS


def shortest_runs(n_words: list[int]) -> list[tuple[int, int]]:
    """Runs of two lines or more as (first line, line after the last), in order.

    They have PASSAGE_WORDS words, and fewer without their first or without their last line.
    """
    total = [0, *accumulate(n_words)]
    found = {(start, bisect_left(total, before + PASSAGE_WORDS)) for start, before in enumerate(total)}
    found |= {(bisect_right(total, upto - PASSAGE_WORDS) - 1, end) for end, upto in enumerate(total)}
    return sorted((start, end) for start, end in found if start >= 0 and start + 1 < end < len(total))


def run_hashes(lines: list[bytes], runs: list[tuple[int, int]]) -> list[bytes]:
    """A 128-bit hash of the lines of each run."""
    upto, powers = [0], [1]
    for line in lines:
        upto.append((upto[-1] * FACTOR + int.from_bytes(blake2b(line, digest_size=16).digest())) % MODULUS)
        powers.append(powers[-1] * FACTOR % MODULUS)
    return [((upto[end] - upto[start] * powers[end - start]) % MODULUS).to_bytes(16) for start, end in runs]


def chunk_lines(lines: list[bytes]) -> list[tuple[int, int]]:
    """Chunks as (first line, number of lines), in order and without gaps.

    A chunk has two lines or more unless it is a long line or has no short
    neighbour to join.
    """
    chunks: list[tuple[int, int]] = []
    start, before = 0, 0
    for i, line in enumerate(lines):
        if is_passage(line):
            if i > start:
                chunks.append((start, i - start))
            chunks.append((i, 1))
            start, before = i + 1, 0
            continue
        now = xxhash.xxh3_64_intdigest(line)
        if i > start and (before * 31 + now) % (1 << 64) % SPACING == 0:
            chunks.append((start, i + 1 - start))
            start = i + 1
        before = now
    if start < len(lines):
        chunks.append((start, len(lines) - start))
    return chunks


def chunks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text_key, text) to what can be removed: chunks with their text, and runs of lines with their hash.

    ``again`` marks those that stand further up in the same text, without a line in common.
    """
    for batch in slices(batches, "text"):
        rows = []
        for doc, key, text in zip(*(c.to_pylist() for c in batch.columns)):
            lines, ends = text.encode().split(b"\n"), {}
            bodies = [(first, n, b"\n".join(lines[first:first + n])) for first, n in chunk_lines(lines)
                      if n > 1 or is_passage(lines[first])]
            runs = shortest_runs([len(line.split()) for line in lines])
            bodies += [(start, end - start, body) for (start, end), body in zip(runs, run_hashes(lines, runs) if runs else [])]
            for first, n, body in bodies:
                if body and not body.isspace():
                    rows.append((doc, key, first, n, xxhash.xxh3_64_intdigest(body) - (1 << 63), body,
                                 ends.setdefault(body, first + n) <= first))
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), CHUNK_TYPES)],
                                  ["doc_id", "text_key", "first_line", "n_lines", "chunk", "body", "again"])


CHUNK_TYPES = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.bool_()]
CHUNKS = "doc_id long, text_key long, first_line int, n_lines int, chunk long, body binary, again boolean"


def covered_lines(spans: pd.Series) -> pd.Series:
    """Line numbers, each once, of spans written as first line * 2**32 + number of lines."""
    out = []
    for row in spans:
        lines, upto = [], 0
        for first, n in sorted(divmod(span, 1 << 32) for span in row.tolist()):
            lines += range(max(first, upto), first + n)
            upto = max(upto, first + n)
        out.append(lines)
    return pd.Series(out, dtype=object)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, gone): the line numbers, from 0, that each text loses."""
    rows = ids_and_text(docs).where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    chunks = rows.mapInArrow(chunks_of, CHUNKS)
    # Grouping by the text itself compares bytes.  Should two texts share a hash, neither is removed.
    owners = (chunks.groupBy("chunk", "body").agg(F.min("doc_id").alias("owner"), F.count("*").alias("n"))
              .groupBy("chunk").agg(F.min("owner").alias("owner"), F.sum("n").alias("n"), F.count("*").alias("texts"))
              .where("texts = 1 and n > 1"))
    gone = chunks.drop("body").join(owners, "chunk").where("again or doc_id <> owner")
    spans = (gone.groupBy("doc_id", "text_key")
             .agg(F.collect_set(F.expr("shiftleft(bigint(first_line), 32) + n_lines")).alias("spans")))
    return spans.select("doc_id", "text_key", F.pandas_udf(covered_lines, "array<int>")("spans").alias("gone"))


def without_lines(texts: pd.Series, gone: pd.Series) -> pd.Series:
    out = []
    for text, numbers in zip(texts, gone):
        if numbers is not None:
            numbers = set(numbers.tolist())
            text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in numbers)
        out.append(text)
    return pd.Series(out, dtype=object)


def without_repeated_lines(docs: DataFrame, removed: str | None = None) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, every other column as it was.

    ``removed`` names a column to add with the number of lines cut.  A text
    that loses all its lines becomes empty; null and empty texts stay.  Rows
    without doc_id stay whole and do not count as holders of a passage.  Rows
    that repeat a doc_id and its text are one document and are cut alike.
    """
    cut = repeated_lines(docs)
    names = {c: free_name(docs, f"cut_{c}") for c in cut.columns}
    cut = cut.select(*[F.col(c).alias(n) for c, n in names.items()])
    gone = F.col(names["gone"])
    joined = docs.join(cut, (docs["doc_id"] == F.col(names["doc_id"]))
                       & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == F.col(names["text_key"])), "left")
    # Only texts that lose lines travel to Python, and once: filters on the result would repeat a deterministic function.
    shorten = F.pandas_udf(without_lines, "string").asNondeterministic()
    shortened = shorten(F.when(gone.isNotNull(), docs["text"]), gone)
    text = F.coalesce(shortened, docs["text"]).alias("text")
    out = [text if c == "text" else docs[c] for c in docs.columns]
    return joined.select(*out, *([F.coalesce(F.size(gone), F.lit(0)).alias(removed)] if removed else []))


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, text without repeated passages, and n_removed lines, for every document below ``root``."""
    docs = read_rows(spark, root, "documents").select("doc_id", "text")
    return without_repeated_lines(docs, "n_removed")
