"""Inputs shared by many jobs, read once per job and derived lazily."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from precis.operators import summaries as ops
from precis.sources.tables import read_table


@dataclass
class Inputs:
    """Lazily read tables of one folder plus the curated summary views."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def prompts(self) -> DataFrame:
        return self.table("prompts")

    @cached_property
    def current(self) -> DataFrame:
        return ops.current_summaries(self.table("summaries"))

    @cached_property
    def usable(self) -> DataFrame:
        return ops.usable_summaries(self.current, self.prompts)

    @cached_property
    def scored(self) -> DataFrame:
        return self.usable.where("scored")

    @cached_property
    def unscored(self) -> DataFrame:
        return self.usable.where("not scored")


# DuckDB reference SQL shared by the checks of many jobs: the current row per
# student, with the usable, scored and unscored subsets.
CURRENT_SUMMARIES_SQL = r"""
s0 AS (SELECT DISTINCT student_id, prompt_id, text,
              CASE WHEN isnan(content) OR content::VARCHAR ILIKE '%nan%' THEN NULL ELSE content END AS content,
              CASE WHEN isnan(wording) OR wording::VARCHAR ILIKE '%nan%' THEN NULL ELSE wording END AS wording,
              submitted_at, ingested_at FROM summaries),
cur AS (SELECT * EXCLUDE (rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY submitted_at DESC,
                 ingested_at DESC, text DESC NULLS LAST, prompt_id DESC NULLS LAST,
                 content DESC NULLS LAST, wording DESC NULLS LAST) AS rn FROM s0) WHERE rn = 1),
usable AS (SELECT * FROM cur WHERE text IS NOT NULL AND regexp_matches(text, '\S')
           AND prompt_id IN (SELECT prompt_id FROM prompts)),
scored AS (SELECT * FROM usable WHERE content IS NOT NULL AND wording IS NOT NULL),
unscored AS (SELECT * FROM usable WHERE content IS NULL OR wording IS NULL)
"""


def with_current(body: str) -> str:
    """Prefix a query with the current-summary CTEs (``body`` may add more CTEs after a comma)."""
    return "WITH RECURSIVE " + CURRENT_SUMMARIES_SQL + body
