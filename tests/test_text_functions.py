"""Text expressions on small rows built here, odd ones included (NULL,
empty, blanks only, curly quotes, accented letters)."""

from __future__ import annotations

from pyspark.sql import functions as F

from precis.functions import text as tx


def one(spark, expr, value, ddl="x STRING"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("y")).first()["y"]


def test_tokens_split_words_and_single_marks(spark):
    assert one(spark, tx.tokens("x"), "It's a test, isn't it?") == \
        ["It", "'", "s", "a", "test", ",", "isn", "'", "t", "it", "?"]
    assert one(spark, tx.tokens("x"), "Café naïve_x 42") == ["Café", "naïve_x", "42"]
    assert one(spark, tx.tokens("x"), "   ") == []
    assert one(spark, tx.tokens("x"), None) is None


def test_ngrams_of_short_and_long_arrays(spark):
    ddl = "x ARRAY<STRING>"
    assert one(spark, tx.ngrams("x", 2), ["a", "b", "c"], ddl) == ["a b", "b c"]
    assert one(spark, tx.ngrams("x", 3), ["a", "b", "c"], ddl) == ["a b c"]
    assert one(spark, tx.ngrams("x", 3), ["a", "b"], ddl) == []
    assert one(spark, tx.ngrams("x", 2), [], ddl) == []


def test_grade_number(spark):
    cases = {"3rd Grade": 3, "7th Grade": 7, "1st Grade": 0, "2nd Grade": 0, "7": 7, "7.0": 0, None: 0}
    for raw, want in cases.items():
        assert one(spark, tx.grade_number("x"), raw) == want, raw


def test_lexile_number(spark):
    cases = {"1010L": 1010, "950.0": 950, "Non-Prose": None, None: None, "abc": None}
    for raw, want in cases.items():
        assert one(spark, tx.lexile_number("x"), raw) == want, raw


def test_strip_quotes_trim(spark):
    assert one(spark, tx.strip_quotes_trim("x"), '  "The Title" ') == "The Title"
    assert one(spark, tx.strip_quotes_trim("x"), '"T" ') == "T"
    assert one(spark, tx.strip_quotes_trim("x"), '""') == ""


def test_quotes_found_counts_spans_present_in_source(spark):
    df = spark.createDataFrame(
        [('He said "the cat" and "a dog"', "the cat sat"), ('empty "" quote', "anything"),
         ("no quotes", "x"), ('curly “the cat” is not straight', "the cat")],
        "t STRING, s STRING")
    got = [r[0] for r in df.select(tx.quotes_found("t", "s")).collect()]
    assert got == [1, 1, 0, 0]


def test_ratio_or_null(spark):
    df = spark.createDataFrame([(3, 2), (1, 0), (0, 0), (2, -1)], "n INT, d INT")
    got = [r[0] for r in df.select(tx.ratio_or_null(F.col("n"), F.col("d"))).collect()]
    assert got == [1.5, None, None, None]


def test_white_space_words_drop_empty(spark):
    assert one(spark, tx.white_space_words("x"), "  a\tb\r\nc  ") == ["a", "b", "c"]
