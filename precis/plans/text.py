"""Text jobs: cleaning, tokens, model input strings, spelling and the dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precis.functions.text import code_points, tokens
from precis.functions.times import utc_day
from precis.operators.cleaning import clean_columns
from precis.operators.joins import bounded
from precis.operators.spelling import extend_dictionary, unknown_words
from precis.plans.common import Inputs, with_current
from precis.session import run_path
from precis.sources.sinks import write_json_lines

PROMPT_FIELDS = ["prompt_title", "prompt_question", "prompt_text"]


def text_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned summary text and cleaned prompt fields of every current summary."""
    inp = Inputs(spark, root)
    stops = inp.table("stop_words").where(F.col("list_name") == "cleaning")
    texts = clean_columns(inp.current, "student_id", ["text"], stops)
    fields = clean_columns(inp.prompts, "prompt_id", PROMPT_FIELDS, stops)
    return (inp.current.select("student_id", "prompt_id", "text")
            .join(texts, "student_id")
            .join(bounded(fields, rows_of=inp.prompts), "prompt_id", "left")
            .select("student_id", "text", "text_clean",
                    F.col("prompt_title_clean").alias("title_clean"),
                    F.col("prompt_question_clean").alias("question_clean"),
                    "prompt_text_clean"))


def _clean_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL ELSE array_to_string(list_filter(list_filter(list_transform("
            f"string_split_regex({c}, '\\s+'), lambda w: regexp_replace(lower(w), "
            "'[!\"#$%&''()*+,\\-./:;<=>?@\\[\\\\\\]^_`{{|}}~]', '', 'g')), "
            "lambda w: regexp_full_match(w, '\\p{L}+')), lambda w: NOT list_contains(stops.l, w)), ' ') END")


TEXT_NORMALIZE_SQL = with_current(""",
stops AS (SELECT list(word) AS l FROM stop_words WHERE list_name = 'cleaning')
SELECT c.student_id, c.text, """ + _clean_sql("c.text").replace("{{", "{").replace("}}", "}") + """ AS text_clean,
       """ + _clean_sql("p.prompt_title").replace("{{", "{").replace("}}", "}") + """ AS title_clean,
       """ + _clean_sql("p.prompt_question").replace("{{", "{").replace("}}", "}") + """ AS question_clean,
       """ + _clean_sql("p.prompt_text").replace("{{", "{").replace("}}", "}") + """ AS prompt_text_clean
FROM cur c LEFT JOIN prompts p USING (prompt_id), stops""")


def tokenize_words(spark: SparkSession, root: str) -> DataFrame:
    """One row per token of every current summary, with its position."""
    cur = Inputs(spark, root).current
    return cur.select("student_id", F.posexplode(tokens("text")).alias("pos", "token"))


TOKENIZE_WORDS_SQL = with_current(r"""
SELECT student_id, (generate_subscripts(t, 1) - 1)::INTEGER AS pos, unnest(t) AS token
FROM (SELECT student_id, regexp_extract_all(text, '[\p{L}\p{N}_]+|[^\s\p{L}\p{N}_]') AS t FROM cur
      WHERE text IS NOT NULL)""")


def model_input_text(spark: SparkSession, root: str, title_chars: int = 100,
                     question_chars: int = 300, sep: str = "[SEP]") -> DataFrame:
    """Model input per usable summary: truncated title, truncated question, separators, text."""
    inp = Inputs(spark, root)
    p = bounded(inp.prompts.select("prompt_id", "prompt_title", "prompt_question"))
    s = inp.usable.select("student_id", "prompt_id", "text").join(p, "prompt_id")
    text = F.concat(F.substring("prompt_title", 1, title_chars), F.lit(" " + sep),
                    F.substring(F.coalesce("prompt_question", F.lit("")), 1, question_chars),
                    F.lit(" " + sep + " "), F.col("text"))
    return s.select("student_id", text.alias("input_text"), code_points(text).alias("input_chars"))


MODEL_INPUT_TEXT_SQL = with_current("""
SELECT u.student_id, t AS input_text, length(t) AS input_chars FROM (
  SELECT u.student_id, substring(p.prompt_title, 1, 100) || ' [SEP]' || substring(coalesce(p.prompt_question, ''), 1, 300)
         || ' [SEP] ' || u.text AS t FROM usable u JOIN prompts p USING (prompt_id)) u""")


def misspelling_count(spark: SparkSession, root: str) -> DataFrame:
    """Per current summary with text: distinct lower-cased words missing from the dictionary."""
    inp = Inputs(spark, root)
    rows = inp.current.where("has_text").select("student_id", "text")
    return unknown_words(rows, inp.table("word_freq"))


MISSPELLING_COUNT_SQL = with_current(r""",
w AS (SELECT DISTINCT student_id, x AS word FROM (
        SELECT student_id, unnest(string_split_regex(lower(text), '\s+')) AS x FROM cur
        WHERE text IS NOT NULL AND regexp_matches(text, '\S')) WHERE x <> ''),
m AS (SELECT student_id, list_sort(list(word)) AS ws FROM w WHERE word NOT IN (SELECT word FROM word_freq) GROUP BY student_id)
SELECT c.student_id, coalesce(len(m.ws), 0) AS unknown_count, coalesce(m.ws, []::VARCHAR[]) AS unknown_words
FROM cur c LEFT JOIN m USING (student_id) WHERE c.text IS NOT NULL AND regexp_matches(c.text, '\S')""")


def dictionary_build(spark: SparkSession, root: str) -> DataFrame:
    """Spelling dictionary extended with the lower-cased words of all prompt texts."""
    inp = Inputs(spark, root)
    return extend_dictionary(inp.table("word_freq"), inp.prompts)


DICTIONARY_BUILD_SQL = r"""
WITH pw AS (SELECT w AS word, count(*) AS n FROM (
              SELECT unnest(regexp_extract_all(lower(prompt_text), '\p{L}+')) AS w FROM prompts) GROUP BY w)
SELECT coalesce(d.word, pw.word) AS word, coalesce(d.freq, 0) + coalesce(pw.n, 0) AS freq, d.word IS NULL AS added
FROM word_freq d FULL OUTER JOIN pw ON d.word = pw.word"""


def prompt_summary_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Current summaries paired with their existing prompt (blank text kept)."""
    inp = Inputs(spark, root)
    p = bounded(inp.prompts.select("prompt_id", "prompt_title", "prompt_question"))
    return (inp.current.join(p, "prompt_id")
            .select("student_id", "prompt_id", "prompt_title", "prompt_question", "text"))


PROMPT_SUMMARY_PAIRS_SQL = with_current("""
SELECT c.student_id, c.prompt_id, p.prompt_title, p.prompt_question, c.text FROM cur c JOIN prompts p USING (prompt_id)""")


def ids_json(spark: SparkSession, root: str) -> DataFrame:
    """Identifier columns of the usable summaries, written as JSON lines and read back."""
    ids = Inputs(spark, root).usable.select("student_id", "prompt_id")
    path = run_path(spark, root, "summary_ids_json")
    write_json_lines(ids, path)
    return spark.read.schema(ids.schema).json(path)


IDS_JSON_SQL = with_current("SELECT student_id, prompt_id FROM usable")


def late_arrival_report(spark: SparkSession, root: str, late_hours: int = 24) -> DataFrame:
    """Per UTC ingestion day: rows, rows over a day late, largest and mean delay in seconds."""
    s = Inputs(spark, root).table("summaries").dropDuplicates()
    delay = (F.unix_micros("ingested_at") - F.unix_micros("submitted_at")) / 1e6
    d = s.select(utc_day("ingested_at").alias("ingest_day"), delay.alias("delay"))
    return d.groupBy("ingest_day").agg(
        F.count("*").alias("rows"), F.count(F.when(F.col("delay") > late_hours * 3600, 1)).alias("late_rows"),
        F.max("delay").alias("max_delay_seconds"), F.avg("delay").alias("mean_delay_seconds"))


LATE_ARRIVAL_REPORT_SQL = """
WITH s AS (SELECT DISTINCT * FROM summaries),
d AS (SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS ingest_day,
             (epoch_us(ingested_at) - epoch_us(submitted_at)) / 1e6 AS delay FROM s)
SELECT ingest_day, count(*) AS rows, count(*) FILTER (WHERE delay > 86400) AS late_rows,
       max(delay) AS max_delay_seconds, avg(delay) AS mean_delay_seconds FROM d GROUP BY ingest_day"""


def spell_correct(spark: SparkSession, root: str) -> DataFrame:
    """Each current summary with unknown words replaced by the closest, most frequent dictionary word."""
    inp = Inputs(spark, root)
    from precis.operators.spelling import correct_texts
    rows = inp.current.where("has_text").select("student_id", "text")
    return correct_texts(rows, inp.table("word_freq"))


SPELL_CORRECT_SQL = with_current(r""",
pieces AS (SELECT student_id, unnest(p) AS piece, generate_subscripts(p, 1) AS pos FROM (
             SELECT student_id, regexp_extract_all(text, '\p{L}+|[^\p{L}]+') AS p FROM cur
             WHERE text IS NOT NULL AND regexp_matches(text, '\S'))),
unk AS (SELECT DISTINCT lower(piece) AS u FROM pieces WHERE regexp_matches(piece, '^\p{L}')
        AND lower(piece) NOT IN (SELECT word FROM word_freq)),
ukeys AS (SELECT DISTINCT u, k FROM (SELECT u, unnest([u] || list_transform(range(1, length(u) + 1),
          lambda i: substring(u, 1, i - 1) || substring(u, i + 1))) AS k FROM unk)),
dkeys AS (SELECT DISTINCT word, freq, k FROM (SELECT word, freq, unnest([word] || list_transform(range(1, length(word) + 1),
          lambda i: substring(word, 1, i - 1) || substring(word, i + 1))) AS k FROM word_freq)),
cand AS (SELECT DISTINCT u, word AS d, freq, levenshtein(u, word) AS lev FROM ukeys JOIN dkeys USING (k)),
fix AS (SELECT u, arg_min(d, (lev, -freq, d)) AS d FROM cand GROUP BY u)
SELECT p.student_id, string_agg(coalesce(f.d, p.piece), '' ORDER BY p.pos) AS fixed_text, count(f.d) AS corrected
FROM pieces p LEFT JOIN fix f ON lower(p.piece) = f.u GROUP BY p.student_id""")


def entity_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per usable summary and entity label: distinct gazetteer entities shared with its prompt."""
    from precis.operators.entities import shared_entities
    inp = Inputs(spark, root)
    return shared_entities(inp.usable, inp.prompts, inp.table("gazetteer"))


ENTITY_OVERLAP_SQL = with_current(r""",
g AS (SELECT DISTINCT lower(phrase) AS phrase, label FROM gazetteer),
st AS (SELECT student_id, prompt_id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+|[^\s\p{L}\p{N}_]') AS t FROM usable),
pt AS (SELECT prompt_id, regexp_extract_all(lower(prompt_text), '[\p{L}\p{N}_]+|[^\s\p{L}\p{N}_]') AS t FROM prompts),
sg AS (SELECT DISTINCT student_id, prompt_id, x AS phrase FROM (SELECT student_id, prompt_id, unnest(
         list_concat(t, list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]),
                     list_transform(range(1, len(t) - 1), lambda i: t[i] || ' ' || t[i + 1] || ' ' || t[i + 2]),
                     list_transform(range(1, len(t) - 2), lambda i: t[i] || ' ' || t[i + 1] || ' ' || t[i + 2] || ' ' || t[i + 3]))) AS x FROM st)),
pg AS (SELECT DISTINCT prompt_id, x AS phrase FROM (SELECT prompt_id, unnest(
         list_concat(t, list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]),
                     list_transform(range(1, len(t) - 1), lambda i: t[i] || ' ' || t[i + 1] || ' ' || t[i + 2]),
                     list_transform(range(1, len(t) - 2), lambda i: t[i] || ' ' || t[i + 1] || ' ' || t[i + 2] || ' ' || t[i + 3]))) AS x FROM pt)),
se AS (SELECT DISTINCT sg.student_id, sg.prompt_id, g.phrase, g.label FROM sg JOIN g USING (phrase)),
pe AS (SELECT DISTINCT pg.prompt_id, g.phrase, g.label FROM pg JOIN g USING (phrase))
SELECT se.student_id, se.label, count(*) AS shared FROM se JOIN pe USING (prompt_id, phrase, label)
GROUP BY se.student_id, se.label""")
