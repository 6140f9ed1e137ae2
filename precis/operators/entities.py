"""Named-entity overlap by gazetteer phrase matching.

An entity of a text is a (lower-cased phrase, label) whose phrase, split on
blanks, equals a run of consecutive tokens.  Token n-grams up to the longest
phrase are equi-joined to the gazetteer (broadcast after a size check);
prompt entities are found once per prompt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precis.functions.text import lower_tokens, ngrams
from precis.operators.joins import bounded


def phrase_table(gazetteer: DataFrame) -> tuple[DataFrame, int]:
    """Distinct (phrase, label) lower-cased, and the most blank-separated words of a phrase."""
    g = gazetteer.select(F.lower("phrase").alias("phrase"), "label").distinct()
    longest = g.agg(F.max(F.size(F.split("phrase", " ")))).first()[0] or 1
    return g, int(longest)


def entities(rows: DataFrame, key: list[str], text: str, phrases: DataFrame, longest: int) -> DataFrame:
    """``key..., phrase, label`` for every gazetteer entity found in ``text``."""
    toks = rows.select(*key, lower_tokens(text).alias("_t"))
    grams = F.array_distinct(F.flatten(F.array(*[ngrams("_t", n) for n in range(1, longest + 1)])))
    exploded = toks.select(*key, F.explode(grams).alias("phrase"))
    return exploded.join(bounded(phrases), "phrase").select(*key, "phrase", "label").distinct()


def shared_entities(usable: DataFrame, prompts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """``student_id, label, shared``: distinct entities found in both summary and prompt, per label."""
    phrases, longest = phrase_table(gazetteer)
    s = entities(usable.select("student_id", "prompt_id", "text"), ["student_id", "prompt_id"], "text",
                 phrases, longest)
    p = entities(prompts.select("prompt_id", "prompt_text"), ["prompt_id"], "prompt_text", phrases, longest)
    both = s.join(p, ["prompt_id", "phrase", "label"], "left_semi")
    return both.groupBy("student_id", "label").agg(F.count("*").alias("shared"))
