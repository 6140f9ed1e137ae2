"""Text cleaning: lower-case, strip ASCII punctuation, keep alphabetic words,
drop stop words, re-join with single blanks.

Words of all cleaned columns of a row are exploded once with their column
and position, filtered, anti-joined to the stop list (a broadcast hash join
after a size check) and gathered back per row key in position order.  The
gather is bounded by one row's text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precis.functions.text import ASCII_PUNCTUATION, white_space_words
from precis.operators.joins import bounded


def _tagger(j: int):
    def tag(w, i):
        return F.struct(F.lit(j).alias("c"), i.alias("p"),
                        F.translate(F.lower(w), ASCII_PUNCTUATION, "").alias("w"))
    return tag


def _of_column(j: int):
    return lambda x: x["c"] == j


def clean_columns(df: DataFrame, key: str, columns: list[str], stop_words: DataFrame,
                  suffix: str = "_clean") -> DataFrame:
    """``key`` plus ``<column><suffix>`` for each column; NULL stays NULL."""
    parts = [F.coalesce(F.transform(white_space_words(F.col(c)), _tagger(j)), F.array())
             for j, c in enumerate(columns)]
    words = (df.select(key, F.explode(F.flatten(F.array(*parts))).alias("x"))
             .select(key, "x.c", "x.p", "x.w")
             .where(F.col("w").rlike(r"^\p{L}+$")))
    kept = words.join(bounded(stop_words.select(F.col("word").alias("w")).distinct()), "w", "left_anti")
    gathered = kept.groupBy(key).agg(F.collect_list(F.struct("c", "p", "w")).alias("_ws"))
    out = df.select(key, *columns).join(gathered, key, "left")
    ws = F.coalesce(F.col("_ws"), F.array())
    cleaned = [F.when(F.col(c).isNotNull(), F.array_join(F.transform(
        F.array_sort(F.filter(ws, _of_column(j))), lambda x: x["w"]), " ")).alias(c + suffix)
        for j, c in enumerate(columns)]
    return out.select(key, *cleaned)
