"""Order-dependent dedup: the newest (or first) row per key.

Written as ``row_number() = 1`` over a window partitioned by the key. Spark
plans this filter as a window group limit, which keeps one row per key in
each map task before the shuffle as well as after it, so a key holding a
large share of all rows sends one row per map task to its reducer. Unlike an
aggregate over a struct of all columns, the window lets column pruning reach
the Parquet scan: a job that needs five columns of the newest element reads
only those five.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITION = ("export_file", "export_pos")


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], newest: bool) -> DataFrame:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ordering = [c.desc() if newest else c.asc() for c in cols]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def newest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str] = POSITION) -> DataFrame:
    """One row per key: the one with the greatest ``order`` (export position by default)."""
    return _pick(df, keys, order, newest=True)


def newest_per_key_narrow(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str] = POSITION) -> DataFrame:
    """As ``newest_per_key`` for a frame of a few columns, as a ``max_by`` aggregate.

    The aggregate result is known to be unique per key, so the optimizer can
    drop an outer join to it when a query uses none of its columns.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_key = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), order_key).alias("_picked"))
    return picked.select(*keys, *[F.col(f"_picked.{c}").alias(c) for c in rest])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str] = POSITION) -> DataFrame:
    """One row per key: the one with the least ``order``."""
    return _pick(df, keys, order, newest=False)


def non_empty(col: Column) -> Column:
    return col.isNotNull() & (col != "")


def non_blank(col: Column) -> Column:
    return col.isNotNull() & (F.regexp_replace(col, r"(?U)\s", "") != "")
