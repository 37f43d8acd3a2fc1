"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.session import fresh_dir, shared_dir

# Most rows of a few fixed-width columns that are sent to every executor (some tens of MB).
MAX_BROADCAST_ROWS = 500_000


def cut(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` (fixed-width columns only), marked for broadcast if it has at most ``max_rows`` rows.

    Beyond that it is returned plain and Spark shuffles both sides of the join.
    """
    kept = cut(df)
    return F.broadcast(kept) if kept.limit(max_rows + 1).count() <= max_rows else kept


def in_slices(batches: Iterable[pd.DataFrame], column: str, chars: int) -> Iterator[pd.DataFrame]:
    """The batches cut into runs of rows with about ``chars`` characters of ``column``.

    Keeps the arrays built from a slice small, however large Arrow's batches are.
    """
    for batch in batches:
        sizes = batch[column].str.len().fillna(0).astype("int64")
        for _, part in batch.groupby(((sizes.cumsum() - sizes) // chars).to_numpy(), sort=False):
            yield part.reset_index(drop=True)


def hex64(value: Column) -> Column:
    """A long as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def store(df: DataFrame, label: str, row_group: int | None = None) -> DataFrame:
    """``df`` written as Parquet to a new folder in the shared one, and read from there; smaller than a checkpoint.

    Spark reads up to 4096 rows of a row group at once. For large rows,
    ``row_group`` (bytes) keeps what a task holds in memory small.
    """
    path = fresh_dir(df.sparkSession, label)
    (df.write.option("parquet.block.size", row_group) if row_group else df.write).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
