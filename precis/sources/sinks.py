"""Writers: every curated table is written whole and read back from storage,
which also cuts the lineage of the job that produced it."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the stored table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row; quotes, outer blanks and embedded newlines survive a re-read."""
    (df.write.mode("overwrite").option("header", True).option("quote", '"')
       .option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line, keys in column order."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
