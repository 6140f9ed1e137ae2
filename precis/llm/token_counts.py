"""Count the tokens of texts under a byte-pair vocabulary, without making them.

A word starts as one symbol per byte.  A heap holds its adjacent pairs by
merge rank, and a linked list its symbols: the pair of lowest rank is merged
until no pair has a rank, and the count is the number of symbols at the start
less the number of merges.  Words repeat, so each worker keeps the counts of
words it has seen, up to KEPT_WORDS.

The vocabulary is a ``tokenizers`` JSON file of the kind with word ends: text
is put into NFC, lower-cased character by character and split by a pattern;
white space is dropped; the special strings of the file count as one token.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precis.functions.shipping import ship_by_value
from precis.llm.frames import ids_and_text, once_per_process, read_rows, slices

ship_by_value(__name__)

LIMIT = 2048
KEPT_WORDS = 700_000


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself where it is printable, else one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


#: Bits for a symbol's number, and for a place in a word.
SYMBOL, PLACE = 20, 40


class PairMerges:
    """Merge rules by the numbers of two adjacent symbols.

    Rules and heap entries are single integers that order by rank: a rule is
    (rank, merged symbol), and an entry adds the place of the left symbol.
    """

    def __init__(self, merges: list, word_end: str) -> None:
        numbers: dict[str, int] = {}
        number = lambda s: numbers.setdefault(s, len(numbers))
        self.rules: dict[int, int] = {}
        for rank, pair in enumerate(merges):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.rules.setdefault(number(left) << SYMBOL | number(right), rank << SYMBOL | number(left + right))
        symbols = byte_symbols()
        self.inner = [number(s) for s in symbols]
        self.last = [number(s + word_end) for s in symbols]

    def count(self, word: bytes) -> int:
        """Symbols left of ``word`` after all merges."""
        n = len(word)
        if n < 2:
            return n
        symbols = [self.inner[b] for b in word]
        symbols[-1] = self.last[word[-1]]
        rule_of = self.rules.get
        heap = [rule << PLACE | i for i in range(n - 1)
                if (rule := rule_of(symbols[i] << SYMBOL | symbols[i + 1])) is not None]
        heapq.heapify(heap)
        following, before = list(range(1, n + 1)), list(range(-1, n - 1))
        merges = 0
        while heap:
            entry = heapq.heappop(heap)
            i, rule = entry & (1 << PLACE) - 1, entry >> PLACE
            j = following[i]
            if j == n or rule_of(symbols[i] << SYMBOL | symbols[j]) != rule:
                continue  # one of the two was merged since
            merges += 1
            new = symbols[i] = rule & (1 << SYMBOL) - 1
            symbols[j] = -1
            following[i] = k = following[j]
            if k < n:
                before[k] = i
                if (rule := rule_of(new << SYMBOL | symbols[k])) is not None:
                    heapq.heappush(heap, rule << PLACE | i)
            if (h := before[i]) >= 0 and (rule := rule_of(symbols[h] << SYMBOL | new)) is not None:
                heapq.heappush(heap, rule << PLACE | h)
        return n - merges


def counter(vocabulary: str) -> Callable[[str], int]:
    """A function that counts the tokens of a run of text without white space around it."""
    spec = json.loads(vocabulary)
    model = spec["model"]
    merges = PairMerges(model["merges"], model["end_of_word_suffix"] or "")
    split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
    split = regex.compile(split)
    special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
    special = regex.compile("|".join(special)) if special else None
    kept: dict[str, int] = {}

    def count(text: str) -> int:
        total, parts = 0, [text]
        if special and "<" in text:
            parts = special.split(text)
            total = len(parts) - 1
        for part in parts:
            lowered = part.lower() if part.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", part)))
            for word in split.findall(lowered):
                n = kept.get(word)
                if n is None:
                    if len(kept) >= KEPT_WORDS:
                        kept.clear()
                    n = kept[word] = merges.count(word.encode())
                total += n
        return total
    return count


class Counts(dict):
    """Token counts by blank-separated run of text, filled on first use and emptied when full."""

    def __init__(self, count: Callable[[str], int]) -> None:
        self.count = count

    def __missing__(self, run: str) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        n = self[run] = self.count(run)
        return n


#: White space to str.split(), but not to the pattern of the vocabulary.
SEPARATORS = re.compile("[\x1c-\x1f]")


def text_runs(text: str) -> list[str]:
    """Parts of ``text`` between white space; no token reaches across it."""
    return text.split(" ") if SEPARATORS.search(text) else text.split()


def count_tokens(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = vocabulary.value
        counts = once_per_process(("token counts", hash(text)), lambda: Counts(counter(text)))
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            tokens = [sum(map(counts.__getitem__, text_runs(t))) for t in texts.to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()),
                                   pa.array(np.array(tokens, dtype=np.int64))], ["doc_id", "n_bytes", "n_tokens"])
    return run


def token_counts(docs: DataFrame, vocabulary: str, limit: int = LIMIT) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit for each row of ``docs`` (doc_id, text).

    ``vocabulary`` is the path of the JSON file, read once on the driver.  A
    null or empty text has no tokens.  Other columns are not read, and
    repeated rows are counted alike.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    counted = ids_and_text(docs).mapInArrow(count_tokens(shared), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of every document below ``root``; the vocabulary defaults to that in TOKENIZER_DIR."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts(read_rows(spark, root, "documents"), vocabulary)
