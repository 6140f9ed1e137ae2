"""Global positions without a single-task window.

``row_number()`` over an unpartitioned window sorts every row on one task.
Here rows are range-partitioned on the order key and sorted inside each
partition; each row's index inside its partition comes from
``monotonically_increasing_id`` (partition index in the upper 31 bits, row
number in the lower 33), and a partition's offset is the number of rows of
all earlier partitions, computed from one count per partition.

The ranged rows are checkpointed into the shared checkpoint folder before
they are used twice, so both uses see the same partition boundaries (range
boundaries come from sampling and could differ between two evaluations)
and the lineage is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from precis.session import work_dir


def with_positions(df: DataFrame, order: list[Column | str], name: str = "pos",
                   partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key); then the
    positions depend only on the rows, not on input order or partitioning.
    """
    spark = df.sparkSession
    work_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pid = F.spark_partition_id()
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", pid)
              .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33))
              .checkpoint(eager=True))
    sizes = ranged.groupBy("_pid").agg(F.count("*").alias("_n"))
    # one row per partition: bounded by the partition count, so ordering it whole is cheap
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_pid", "_local", "_offset"))


def with_group_positions(df: DataFrame, groups: list[str], order: list[Column | str],
                         name: str = "pos") -> DataFrame:
    """Add ``name``: the 0-based position of each row inside its group, in ``order``.

    Positions are global positions over (groups, order) minus the group's
    first position; a group holding most rows is still spread over many tasks.
    """
    ranked = with_positions(df, [*groups, *order], "_gpos")
    starts = ranked.groupBy(*groups).agg(F.min("_gpos").alias("_start"))
    return (ranked.join(starts, groups)
            .withColumn(name, F.col("_gpos") - F.col("_start")).drop("_gpos", "_start"))


def with_running_sums(df: DataFrame, group: str, order: str, columns: list[str]) -> DataFrame:
    """Replace ``columns`` by their sums over all rows of the group up to this one, in ``order``.

    ``order`` has no value twice in a group.  Each partition holds a range of
    (group, order) and adds up its own rows; what the partitions before it sum to is added to
    that, so a group may be spread over many tasks.
    """
    work_dir(df.sparkSession)
    ranged = df.repartitionByRange(group, order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # a partition has a row here for each group it holds a part of
    before = (ranged.groupBy(group, "_pid").agg(*[F.sum(c).alias(f"_{c}") for c in columns])
              .select(group, "_pid", *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in columns]))
    here = Window.partitionBy("_pid", group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select(*[F.sum(c).over(here).alias(c) if c in columns else F.col(c) for c in ranged.columns])
    return local.join(before, [group, "_pid"]).select(*[(F.col(c) + F.col(f"_{c}")).alias(c) if c in columns else F.col(c) for c in df.columns])
