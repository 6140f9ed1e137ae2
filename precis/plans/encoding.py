"""Encoding jobs: padded and variable-length ids, cached encodings, batches,
length statistics and vocabulary size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precis.functions.text import lower_tokens, tokens
from precis.operators.buckets import least_padding
from precis.operators import encoding as enc
from precis.operators.ordering import with_positions
from precis.operators.folds import seeded_key
from precis.plans.common import Inputs, with_current
from precis.session import output_path
from precis.sources.sinks import write_parquet

BATCH = 32


def encoded(inp: Inputs) -> DataFrame:
    rows = inp.usable.select("student_id", "text")
    return enc.encode(rows, enc.vocabulary(rows))


def encode_pad(spark: SparkSession, root: str) -> DataFrame:
    """32 ids per usable summary: start, first 30 token ids, end, padding; with mask and length."""
    return enc.padded(encoded(Inputs(spark, root)))


VOCAB_SQL = r""",
tok AS (SELECT student_id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+|[^\s\p{L}\p{N}_]') AS t FROM usable),
vocab AS (SELECT token, (row_number() OVER (ORDER BY count(*) DESC, token) + 3)::INTEGER AS id
          FROM (SELECT unnest(t) AS token FROM tok) GROUP BY token),
firsts AS (SELECT student_id, unnest(t[1:30]) AS token, generate_subscripts(t[1:30], 1) AS pos FROM tok),
enc AS (SELECT student_id, [1] || list(v.id ORDER BY f.pos) || [2] AS input_ids
        FROM firsts f JOIN vocab v USING (token) GROUP BY student_id),
encl AS (SELECT student_id, input_ids, len(input_ids)::INTEGER AS length FROM enc)
"""

ENCODE_PAD_SQL = with_current(VOCAB_SQL + """
SELECT student_id, input_ids || list_transform(range(32 - length), lambda x: 0) AS input_ids,
       list_transform(range(32), lambda i: CASE WHEN i < length THEN 1 ELSE 0 END) AS attention_mask, length
FROM encl""")


def encode_varlen(spark: SparkSession, root: str) -> DataFrame:
    """Unpadded ids with their length and, for scored summaries, the two score labels."""
    inp = Inputs(spark, root)
    labels = inp.usable.select("student_id", F.when(F.col("scored"), F.array("content", "wording")).alias("labels"))
    return encoded(inp).join(labels, "student_id").select("student_id", "input_ids", F.col("length").cast("int"), "labels")


ENCODE_VARLEN_SQL = with_current(VOCAB_SQL + """
SELECT e.student_id, e.input_ids, e.length,
       CASE WHEN u.content IS NOT NULL AND u.wording IS NOT NULL THEN [u.content, u.wording] END AS labels
FROM encl e JOIN usable u USING (student_id)""")


def encoded_cache(spark: SparkSession, root: str, overwrite: bool = False,
                  path: str | None = None) -> DataFrame:
    """Padded encoding stored once; later runs read it unless ``overwrite`` is set."""
    target = path or output_path(spark, "encoded", "src=" + "".join(c if c.isalnum() else "_" for c in root))
    if not overwrite:
        try:
            stored = spark.read.parquet(target)
            stored.limit(1).count()
            return stored
        except Exception:
            pass
    return write_parquet(encode_pad(spark, root), target)


def batch_assign(spark: SparkSession, root: str, size: int = BATCH) -> DataFrame:
    """Mini-batch number and position of each usable summary in student id order."""
    rows = Inputs(spark, root).usable.select("student_id")
    return enc.batches_in_order(rows, [F.col("student_id")], size).select("student_id", "batch_id", "batch_pos")


BATCH_ASSIGN_SQL = with_current("""
SELECT student_id, (r // 32)::BIGINT AS batch_id, (r % 32)::INTEGER AS batch_pos
FROM (SELECT student_id, row_number() OVER (ORDER BY student_id) - 1 AS r FROM usable)""")


def length_sorted_batches(spark: SparkSession, root: str, size: int = BATCH) -> DataFrame:
    """Usable summaries ordered by encoded length (then id) and cut into batches."""
    rows = Inputs(spark, root).usable.select(
        "student_id", (F.least(F.size(tokens("text")), F.lit(enc.MAX_TOKENS)) + 2).cast("int").alias("length"))
    return (enc.batches_in_order(rows, [F.col("length"), F.col("student_id")], size)
            .select("student_id", "length", "batch_id"))


LENGTH_SORTED_BATCHES_SQL = with_current(r"""
SELECT student_id, length, ((row_number() OVER (ORDER BY length, student_id) - 1) // 32)::BIGINT AS batch_id
FROM (SELECT student_id, (least(len(regexp_extract_all(text, '[\p{L}\p{N}_]+|[^\s\p{L}\p{N}_]')), 30) + 2)::INTEGER AS length
      FROM usable)""")


def _batched_encoding(inp: Inputs) -> DataFrame:
    e = encoded(inp)
    return enc.batch_max(enc.batches_in_order(e, [F.col("student_id")], BATCH), "length", "_m")


def batch_trim(spark: SparkSession, root: str) -> DataFrame:
    """Encoded ids padded only to the longest sequence of their batch, with masks."""
    b = _batched_encoding(Inputs(spark, root))
    ids, mask = enc.pad_to(F.col("input_ids"), F.col("length"), F.col("_m"))
    return b.select("student_id", "batch_id", ids.alias("input_ids"), mask.alias("attention_mask"))


BATCHED_ENC_SQL = """,
b AS (SELECT *, (row_number() OVER (ORDER BY student_id) - 1) // 32 AS batch_id FROM encl),
bm AS (SELECT *, max(length) OVER (PARTITION BY batch_id) AS m FROM b)
"""

BATCH_TRIM_SQL = with_current(VOCAB_SQL + BATCHED_ENC_SQL + """
SELECT student_id, batch_id::BIGINT AS batch_id, input_ids || list_transform(range(m - length), lambda x: 0) AS input_ids,
       list_transform(range(m), lambda i: CASE WHEN i < length THEN 1 ELSE 0 END) AS attention_mask
FROM bm""")


def batch_pad_multiple(spark: SparkSession, root: str, multiple: int = 16) -> DataFrame:
    """Encoded ids padded to the batch maximum rounded up to a multiple of ``multiple``."""
    b = _batched_encoding(Inputs(spark, root))
    width = (F.ceil(F.col("_m") / multiple) * multiple).cast("int")
    ids, _ = enc.pad_to(F.col("input_ids"), F.col("length"), width)
    return b.select("student_id", "batch_id", width.alias("padded_len"), ids.alias("input_ids"))


BATCH_PAD_MULTIPLE_SQL = with_current(VOCAB_SQL + BATCHED_ENC_SQL + """
SELECT student_id, batch_id::BIGINT AS batch_id, (16 * ceil(m / 16))::INTEGER AS padded_len,
       input_ids || list_transform(range((16 * ceil(m / 16))::INTEGER - length), lambda x: 0) AS input_ids
FROM bm""")


def seeded_shuffle(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """A seeded random order of the usable summaries, ranks 1..n, same on every run and partitioning."""
    rows = Inputs(spark, root).usable.select("student_id")
    ranked = with_positions(rows, [seeded_key("student_id", seed), F.col("student_id")], "_pos")
    return ranked.select("student_id", (F.col("_pos") + 1).alias("shuffle_rank"))


def summary_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact count and approximate median, 90th and 99th percentile of token length.

    ``percentile_approx`` with accuracy 10,000 keeps rank error within 0.01%
    of n and returns lengths that occur; its sketches merge map-side.
    """
    lengths = Inputs(spark, root).usable.select(F.size(tokens("text")).cast("long").alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], 10000)
    return lengths.agg(F.count("*").alias("n"), q.alias("q")).select(
        "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_vocabulary_size(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Exact summary count and approximate distinct lower-cased tokens per prompt and overall.

    Both are rollups over prompt_id; the distinct count is a HyperLogLog++
    sketch (relative standard deviation ``rsd``) merged map-side, so a prompt
    holding a large share of the rows never needs its token set in one place.
    """
    usable = Inputs(spark, root).usable
    rows = (usable.rollup("prompt_id").agg(F.count("*").alias("summaries"), F.grouping("prompt_id").alias("_g")))
    toks = (usable.select("prompt_id", F.explode(lower_tokens("text")).alias("t"))
            .rollup("prompt_id").agg(F.approx_count_distinct("t", rsd).alias("distinct_tokens"),
                                     F.grouping("prompt_id").alias("_g")))
    return (rows.join(toks, [rows["_g"] == toks["_g"], rows["prompt_id"].eqNullSafe(toks["prompt_id"])], "left")
            .select(rows["prompt_id"], "summaries", F.coalesce("distinct_tokens", F.lit(0)).cast("long").alias("distinct_tokens")))


BUCKETS, BUCKET_STEP = 8, 16


def padding_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Every usable summary with its encoded length and the padded length it goes to.

    The padded lengths, a few multiples of BUCKET_STEP, are those that waste least over all
    summaries.  They follow from the number of rows for each multiple, which is all that the driver sees.
    """
    rows = Inputs(spark, root).usable.select("student_id", (F.size(tokens("text")) + 2).cast("int").alias("length"))
    step = (F.ceil(F.col("length") / BUCKET_STEP) * BUCKET_STEP).cast("int")
    chosen = least_padding({r["step"]: r["n"] for r in rows.groupBy(step.alias("step")).agg(F.count("*").alias("n")).collect()}, BUCKETS)
    fits = F.filter(F.array(*map(F.lit, chosen)).cast("array<int>"), lambda b: b >= F.col("length"))
    return rows.withColumn("padded_len", F.get(fits, 0))
