"""Text expressions over string and token-array columns.

All of them are built from Spark SQL functions and higher-order array
functions, so they run in the JVM next to the scan, one row at a time,
without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters, digits and underscore, or any
# single other character that is not white space.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+|[^\s\p{L}\p{N}_]"
# A word for spelling purposes is a maximal run of Unicode letters.
LETTER_RUN_PATTERN = r"\p{L}+"
# The 32 ASCII punctuation characters, deleted by text cleaning.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# Span between two successive straight double quotes (U+0022).
QUOTED_SPAN_PATTERN = r'"([^"]*)"'


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Token array of a text, case kept; NULL text gives NULL."""
    return F.regexp_extract_all(col_(text), F.lit(TOKEN_PATTERN), 0)


def lower_tokens(text: Column | str) -> Column:
    return tokens(F.lower(col_(text)))


def has_text(text: Column | str) -> Column:
    """True when the text holds a character that is not white space."""
    t = col_(text)
    return t.isNotNull() & t.rlike(r"\S")


def ngrams(arr: Column | str, n: int) -> Column:
    """Consecutive ``n``-token sequences joined by one blank; shorter arrays give [].

    Pass a column reference, not an expression: the array is read once per
    element inside the lambda.
    """
    a = col_(arr)
    starts = F.slice(a, 1, F.greatest(F.size(a) - n + 1, F.lit(0)))
    return F.transform(starts, lambda x, i: F.concat_ws(" ", x, *[F.get(a, i + k) for k in range(1, n)]))


def shared_count(left: Column, right: Column) -> Column:
    """Number of distinct elements present in both arrays.

    ``array_intersect`` hashes its second array for every row and probes it
    with the first, so pass the shorter array second: a summary's n-grams,
    not the prompt's.
    """
    return F.size(F.array_intersect(left, right)).cast("long")


def ratio_or_null(num: Column, den: Column) -> Column:
    """num / den, NULL where the divisor is at most 0."""
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def quoted_spans(text: Column | str) -> Column:
    return F.regexp_extract_all(col_(text), F.lit(QUOTED_SPAN_PATTERN), 1)


def quotes_found(text: Column | str, source: Column | str) -> Column:
    """Quoted spans of ``text`` (empty ones too) found verbatim in ``source``, repeats counted."""
    src = col_(source)
    return F.size(F.filter(quoted_spans(text), lambda q: F.contains(src, q))).cast("long")


def strip_quotes_trim(title: Column | str) -> Column:
    """Remove every U+0022, then leading and trailing white space."""
    return F.regexp_replace(F.regexp_replace(col_(title), '"', ""), r"^\s+|\s+$", "")


def grade_number(grade: Column | str) -> Column:
    """'3rd Grade' -> 3, '7' -> 7; '1st Grade', '7.0', NULL or anything else -> 0."""
    rest = F.regexp_replace(F.regexp_replace(col_(grade), "rd Grade", ""), "th Grade", "")
    return F.when(rest.rlike("^[0-9]+$"), F.coalesce(rest.try_cast("int"), F.lit(0))) \
            .otherwise(F.lit(0)).cast("int")


def lexile_number(lexile: Column | str) -> Column:
    """'1010L' -> 1010, '950.0' -> 950; NULL, 'Non-Prose' or unreadable -> NULL."""
    c = col_(lexile)
    number = F.regexp_replace(c, "L+$", "").try_cast("decimal(38,10)")
    return F.when(c.isNull() | (c == "Non-Prose"), F.lit(None)).otherwise(number.try_cast("int")).cast("int")


def white_space_words(text: Column | str) -> Column:
    """Words separated by runs of white space; no empty words."""
    return F.filter(F.split(col_(text), r"\s+"), lambda w: w != "")


def letter_runs(text: Column | str) -> Column:
    return F.regexp_extract_all(col_(text), F.lit(LETTER_RUN_PATTERN), 0)


def code_points(text: Column | str) -> Column:
    return F.char_length(col_(text)).cast("long")
