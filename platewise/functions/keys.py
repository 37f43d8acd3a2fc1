"""Stable surrogate keys derived from natural keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_id(entity: str, *parts: Column) -> Column:
    """A UUID-shaped id (8-4-4-4-12 lower-case hex) that is a pure function of
    the entity name and its natural key.

    The key parts are serialised as a JSON array, so separators inside values
    cannot make two keys collide; reruns and any partitioning give the same id.
    """
    digest = F.md5(F.to_json(F.array(F.lit(entity), *[p.cast("string") for p in parts])))
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )
