"""Full ranking within groups that may be very large.

``row_number()`` over a window partitioned by the group puts every row of a
group in one task; when one group holds a large share of all rows (one
account owning a third of the conversations), that task sorts a third of the
data alone. ``rank_within`` gives the same numbers from a range-partitioned
global sort instead, so a big group is spread over many tasks:

1. range-partition and sort by (group, ordering); a large group spans
   several consecutive partitions;
2. number rows with ``monotonically_increasing_id`` (partition index in the
   high bits, row position in the low bits), then checkpoint so the numbering
   is fixed;
3. per (partition, group): first row position and row count, a table with
   at most one row per partition boundary and group;
4. a group's offset in a partition is the count of its rows in earlier
   partitions (a window over that small table);
5. rank = offset + position within the partition's run of the group + 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.session import shared_dir

_ROW_BITS = 33


def rank_within(df: DataFrame, group: str, ordering: Sequence[Column], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: 1, 2, ... per ``group`` in ``ordering`` (which must be a total order)."""
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group), *ordering]
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    numbered = ordered.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    numbered = numbered.withColumns(
        {"_pid": F.shiftright(F.col("_mid"), _ROW_BITS), "_row": F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))}
    )
    runs = numbered.groupBy("_pid", group).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = numbered.join(runs.select("_pid", group, "_first", "_offset"), ["_pid", group])
    rank = (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("int")
    return joined.withColumn(rank_col, rank).drop("_mid", "_pid", "_row", "_first", "_offset")
