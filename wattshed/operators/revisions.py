"""Select row versions per key and upsert batches into stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, struct

from wattshed.operators.joins import disable_broadcast, skew_join


def descending(*columns: str) -> list[Column]:
    return [desc(column) for column in columns]


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per key, ranked by ``order_by``.

    Spark also applies the limit before the shuffle, so a hot key shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")


def top_rank_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the top-ranked rows per key, including ties. Lower-ranked rows are pruned before the shuffle."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", rank).filter(col("_place") == 1).drop("_place")


def anti_join_null_safe(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of ``df`` whose key is not in ``other``, using null-safe equality and keeping duplicates."""
    return _anti_join(df, other, keys)


def upsert_by_key(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str] = (),
) -> DataFrame:
    """Delete the stored rows whose key is in ``batch``, then insert the batch, including duplicates.

    With ``version_cols``, keys stored with a higher version are left unchanged, so batches may arrive out of
    order. Null versions sort lowest. Each side must have only one version per key.
    """
    retained = filter_not_superseded(stored, batch, keys, version_cols)
    if not version_cols:
        return retained.unionByName(batch)
    stored_version = struct(
        *[col(f"_other_{name}").alias(name) for name in version_cols]
    )
    return retained.unionByName(
        _anti_join(
            batch, stored, keys, version_cols, stored_version > struct(*version_cols)
        )
    )


def filter_not_superseded(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str] = (),
) -> DataFrame:
    """Keep the ``stored`` rows whose key is absent from ``batch`` or has a lower version there.

    Stored history may contain many exact duplicates, so the join is salted by input partition id.
    """
    key = struct(*keys).alias("_key")
    version = struct(*version_cols) if version_cols else lit(0)
    batch_versions = (
        batch.select(*keys, *version_cols)
        .distinct()
        .select(key, version.alias("_rival"))
    )
    keyed = stored.select("*", key)
    joined = skew_join(
        keyed,
        batch_versions,
        ["_key"],
        "left",
        salt=spark_partition_id(),
        may_broadcast=False,
    )
    return joined.filter(col("_rival").isNull() | (version > col("_rival"))).drop(
        "_key", "_rival"
    )


def _anti_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str] = (),
    *conditions: Column,
) -> DataFrame:
    """Run a null-safe anti join. ``conditions`` can reference ``compare_cols`` of ``other`` as ``_other_<name>``."""
    other_keys = other.select(
        *[col(name).alias(f"_other_{name}") for name in (*keys, *compare_cols)]
    ).distinct()
    key_conditions = [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys]
    return df.join(
        disable_broadcast(other_keys), [*key_conditions, *conditions], "left_anti"
    )
