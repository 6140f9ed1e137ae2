"""Sequence encoding: corpus vocabulary, ids with markers, padding, masks, batches.

The vocabulary is the distinct lower-cased tokens of the encoded rows,
numbered by (occurrence count desc, token asc) from ``FIRST_ID``.  Counting
combines map-side, so very frequent tokens cost one row per task, and
numbering uses distributed global positions rather than a one-task window.
Token ids are attached by an equi-join of each row's first tokens against
the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from precis.functions.text import lower_tokens
from precis.operators.joins import bounded
from precis.operators.ordering import with_positions

PAD_ID, START_ID, END_ID, FIRST_ID = 0, 1, 2, 4
MAX_TOKENS = 30
MAX_LEN = 32


def vocabulary(rows: DataFrame, text: str = "text") -> DataFrame:
    """``token, id, count`` over all tokens of ``rows``."""
    counts = (rows.select(F.explode(lower_tokens(text)).alias("token"))
              .groupBy("token").agg(F.count("*").alias("count")))
    ranked = with_positions(counts, [F.desc("count"), F.asc("token")], "_pos")
    return ranked.select("token", (F.col("_pos") + FIRST_ID).cast("int").alias("id"), "count")


def encode(rows: DataFrame, vocab: DataFrame, key: str = "student_id", text: str = "text",
           max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``key, input_ids, length``: [START] + ids of the first ``max_tokens`` tokens + [END]."""
    first = rows.select(key, F.posexplode(F.slice(lower_tokens(text), 1, max_tokens)).alias("pos", "token"))
    ids = first.join(bounded(vocab.select("token", "id")), "token")
    gathered = ids.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("pos", "id"))).alias("_ids"))
    input_ids = F.concat(F.array(F.lit(START_ID)), F.transform("_ids", lambda x: x["id"]), F.array(F.lit(END_ID)))
    return gathered.select(key, input_ids.alias("input_ids")).withColumn("length", F.size("input_ids"))


def pad_to(ids: F.Column, length: F.Column, width: F.Column | int) -> tuple[F.Column, F.Column]:
    """Ids padded with PAD_ID to ``width`` entries and the matching attention mask."""
    w = F.lit(width) if isinstance(width, int) else width
    padded = F.concat(ids, F.array_repeat(F.lit(PAD_ID), w - length))
    mask = F.concat(F.array_repeat(F.lit(1), length), F.array_repeat(F.lit(0), w - length))
    return padded, mask


def padded(encoded: DataFrame, width: int = MAX_LEN) -> DataFrame:
    ids, mask = pad_to(F.col("input_ids"), F.col("length"), width)
    return encoded.select("student_id", ids.alias("input_ids"), mask.alias("attention_mask"), "length")


def batches_in_order(rows: DataFrame, order: list, size: int) -> DataFrame:
    """Rows with ``batch_id`` and ``batch_pos``: consecutive runs of ``size`` in ``order``."""
    placed = with_positions(rows, order, "_pos")
    return (placed.withColumn("batch_id", F.floor(F.col("_pos") / size).cast("long"))
            .withColumn("batch_pos", (F.col("_pos") % size).cast("int")).drop("_pos"))


def batch_max(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add the greatest ``column`` of the row's batch (a window over at most one batch)."""
    return df.withColumn(name, F.max(column).over(Window.partitionBy("batch_id")))
