"""Reject documents that break quality rules, and all documents of hosts where most do.

A document fails by itself with too few words, or when too many of its words
stand in three-word windows that the text repeats.  A host's failure rate is
drawn towards the rate of all hosts: a beta prior is fitted to the rates of
the hosts by their mean and variance, so a host with few documents needs more
than bad luck to be rejected.  All of it is column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precis.llm.frames import free_name, read_rows, stored
from precis.operators.joins import bounded

LEAST_WORDS = 50
#: Percent of words in repeated windows.
MOST_REPEATED = 50
#: Share of failures, after shrinking, from which a host is rejected.
HOST_LIMIT = 0.5

WORD = r"[^\\x20\\x09-\\x0D]"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def with_counts(rows: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules use, in place of ``text``.

    n_words and word_chars (code points in words); n_symbols; n_dup_lines,
    lines with a word that equal an earlier line; n_repeat_words, words in
    three-word windows that occur twice or more in the text.
    """
    lines = f"filter(split({text}, '\\n', -1), l -> l rlike '{WORD}')"
    repeated = """case when _ordered is null then 0L
        else aggregate(sort_array(filter(transform(_ordered, (w, j) ->
                 if(w.h = get(_ordered, j - 1).h or w.h = get(_ordered, j + 1).h, w.i, null)), i -> i is not null)),
             named_struct('n', 0L, 'last', -3), (a, i) -> named_struct('n', a.n + least(3, i - a.last), 'last', i), a -> a.n)
        end"""
    ordered = """case when size(array_distinct(_windows)) < size(_windows)
        then sort_array(transform(_windows, (h, i) -> named_struct('h', h, 'i', i))) end"""
    return (rows.withColumn("_words", F.expr(f"regexp_extract_all({text}, '{WORD}+', 0)"))
            .withColumn("_lines", F.expr(lines))
            .withColumn("_hashes", F.expr("transform(_words, w -> xxhash64(w))"))
            .withColumn("_windows", F.expr("""if(size(_hashes) < 3, array(), transform(slice(_hashes, 1, size(_hashes) - 2),
                (h, i) -> xxhash64(h, get(_hashes, i + 1), get(_hashes, i + 2))))"""))
            .withColumn("_ordered", F.expr(ordered))
            .withColumns({
                "n_words": F.expr("cast(size(_words) as long)"),
                "word_chars": F.expr("cast(length(array_join(_words, '')) as long)"),
                "n_symbols": F.expr(f"cast(length(regexp_replace({text}, '[^#*$%&|<>]+', '')) as long)"),
                "n_dup_lines": F.expr("cast(size(_lines) - size(array_distinct(_lines)) as long)"),
                "n_repeat_words": F.expr(repeated)})
            .drop(text, "_words", "_lines", "_hashes", "_windows", "_ordered"))


def fails() -> Column:
    """Whether a document breaks a rule by its own counts."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def rejected_hosts(judged: DataFrame, limit: float = HOST_LIMIT) -> DataFrame:
    """(host, failure_rate) of hosts whose shrunk rate is above ``limit``; ``judged`` has host and base_failed.

    Rows without a host count for none.  With one host, or hosts of equal
    rates, the variance says nothing about the prior, which then weighs as
    much as one document.
    """
    hosts = (judged.where("host is not null").groupBy("host")
             .agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed")))
    rate = F.col("failed") / F.col("n")
    mean, variance = F.avg(rate), F.var_samp(rate)
    weight = F.coalesce(F.when(variance > 0, F.greatest(F.lit(1.0), mean * (1 - mean) / variance - 1)), F.lit(1.0))
    mean, weight = hosts.agg(mean).scalar(), hosts.agg(weight).scalar()
    shrunk = (F.col("failed") + mean * weight) / (F.col("n") + weight)
    return hosts.select("host", shrunk.alias("failure_rate")).where(F.col("failure_rate") > limit)


def rule_verdicts(docs: DataFrame, host: str = "source") -> DataFrame:
    """doc_id, the counts, base_failed and kept for each row of ``docs`` (doc_id, text and a host column).

    A null text has no words and fails.  Other columns are not read, and
    repeated rows are judged alike, each counting for its host.
    """
    rows = docs.select("doc_id", F.col(host).alias("host"), F.coalesce("text", F.lit("")).alias("text"))
    judged = stored(with_counts(rows).withColumn("base_failed", fails()), "rule-counts")
    rejected = bounded(rejected_hosts(judged).withColumn("host_failed", F.lit(True)))
    return (judged.join(rejected, "host", "left")
            .select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.col("host_failed").isNull()).alias("kept")))


def passing_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Rows of ``docs`` that pass their own rules and whose host is not rejected, every column as it was."""
    failed, name = free_name(docs, "base_failed"), free_name(docs, "rejected_host")
    text = free_name(docs, "text_to_count")
    counted = with_counts(docs.withColumn(text, F.coalesce("text", F.lit(""))), text)
    judged = stored(counted.withColumn(failed, fails()).select(*docs.columns, failed), "judged")
    rejected = bounded(rejected_hosts(judged.select(F.col(host).alias("host"), F.col(failed).alias("base_failed")))
                       .select(F.col("host").alias(name)))
    return (judged.where(~F.col(failed)).join(rejected, F.col(host) == F.col(name), "left_anti").select(*docs.columns))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule verdict on every document below ``root``; its source is its host."""
    return rule_verdicts(read_rows(spark, root, "documents"))
