"""Dictionary lookups of words: unknown words, dictionary extension and correction.

Membership is an equi-join of exploded words against the dictionary (a
broadcast hash join when the dictionary passes the size check), never a
per-row scan of the dictionary.  Per-student results are re-aggregated by
student_id, the partitioning the curated summaries already have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precis.functions.text import letter_runs, white_space_words
from precis.operators.joins import bounded


def rows_with_unknown_words(rows: DataFrame, word_freq: DataFrame, key: str = "student_id",
                            text: str = "text") -> DataFrame:
    """``key, unknown_words`` for the rows having a lower-cased white-space word
    absent from ``word_freq``; words distinct and sorted by code point."""
    words = rows.select(key, F.explode(F.array_distinct(white_space_words(F.lower(F.col(text))))).alias("word"))
    missing = words.join(bounded(word_freq.select("word")), "word", "left_anti")
    return missing.groupBy(key).agg(F.array_sort(F.collect_list("word")).alias("unknown_words"))


def unknown_words(rows: DataFrame, word_freq: DataFrame, key: str = "student_id",
                  text: str = "text") -> DataFrame:
    """Per row of ``rows``: ``key, unknown_count, unknown_words``, with 0 and []
    where every word is known."""
    per_row = rows_with_unknown_words(rows, word_freq, key, text)
    out = rows.select(key).join(per_row, key, "left")
    words_col = F.coalesce(F.col("unknown_words"), F.array().cast("array<string>"))
    return out.select(key, F.size(words_col).cast("long").alias("unknown_count"),
                      words_col.alias("unknown_words"))


def extend_dictionary(word_freq: DataFrame, texts: DataFrame, text: str = "prompt_text") -> DataFrame:
    """Dictionary plus every lower-cased letter run of ``texts``.

    freq = dictionary freq (0 if absent) + occurrences in the texts; added =
    the word was not in the dictionary.  A union and one aggregation; no join.
    """
    seen = (texts.select(F.explode(letter_runs(F.lower(F.col(text)))).alias("word"))
            .groupBy("word").agg(F.count("*").alias("freq"), F.lit(0).alias("known")))
    base = word_freq.select("word", "freq", F.lit(1).alias("known"))
    both = base.unionByName(seen)
    return (both.groupBy("word")
            .agg(F.sum("freq").cast("long").alias("freq"), (F.max("known") == 0).alias("added")))


def deletion_keys(words: DataFrame, word: str) -> DataFrame:
    """``word, key`` for the word itself and each string made by deleting one of its characters."""
    w = F.col(word)
    dels = F.transform(F.sequence(F.lit(1), F.greatest(F.length(w), F.lit(1))),
                       lambda i: F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.length(w))))
    keys = F.array_distinct(F.concat(F.array(w), F.when(F.length(w) > 0, dels).otherwise(F.array())))
    return words.select(word, F.explode(keys).alias("key"))


def corrections(unknown: DataFrame, word_freq: DataFrame) -> DataFrame:
    """``u, d``: the chosen dictionary word for each unknown word that has a candidate.

    Candidates share a deletion key (each side: the word or the word with one
    character deleted), found by an equi-join of the two key tables, so no
    unknown word is compared with the whole dictionary.  The choice is the
    least edit distance, then the highest freq, then the smallest word.
    """
    dict_keys = deletion_keys(word_freq.select("word", "freq"), "word").join(word_freq, "word")
    u_keys = deletion_keys(unknown.select("u").distinct(), "u")
    pairs = u_keys.join(bounded(dict_keys), "key").select("u", F.col("word").alias("d"), "freq").distinct()
    scored = pairs.withColumn("lev", F.levenshtein("u", "d"))
    best = F.min(F.struct("lev", (-F.col("freq")).alias("nf"), "d"))
    return scored.groupBy("u").agg(best.alias("b")).select("u", F.col("b.d").alias("d"))


def correct_texts(rows: DataFrame, word_freq: DataFrame, key: str = "student_id",
                  text: str = "text") -> DataFrame:
    """``key, fixed_text, corrected``: unknown letter-run words replaced by their correction.

    Texts are split into alternating letter runs and other runs, so joining
    the pieces back gives the text unchanged except for replaced words.  The
    work on words is done once per distinct unknown word.  Only unknown words
    leave their text, with their place in it; the corrections come back to it.
    """
    parts = F.regexp_extract_all(F.col(text), F.lit(r"\p{L}+|[^\p{L}]+"), 0)
    pieces = rows.select(key, F.posexplode(parts).alias("pos", "piece"))
    unknown = (pieces.where(F.col("piece").rlike(r"^\p{L}")).select(key, "pos", F.lower("piece").alias("u"))
               .join(bounded(word_freq.select(F.col("word").alias("u"))), "u", "left_anti"))
    found = (unknown.join(corrections(unknown, word_freq), "u")
             .groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("pos", "d"))).alias("_d")))
    out = rows.select(key, text).join(found, key, "left")
    fixed = F.array_join(F.transform(parts, lambda piece, i: F.coalesce(F.try_element_at("_d", i), piece)), "")
    return out.select(key, F.when(F.col("_d").isNull(), F.col(text)).otherwise(fixed).alias("fixed_text"),
                      F.when(F.col("_d").isNull(), 0).otherwise(F.size("_d")).cast("long").alias("corrected"))
