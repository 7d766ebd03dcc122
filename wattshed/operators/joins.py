"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

DEFAULT_NUM_SALTS = 16
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 128
MAX_SALTS = 4096


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill to disk, for a join side that grows with the data.

    Spark estimates table size from file size. Keys compress so well that millions of them can fall under the
    broadcast threshold.
    """
    return df.hint("merge")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    salt: Column | str = "ts",
) -> DataFrame:
    """Run an inner, left, semi or anti join, distributing each key's rows by the hash of ``salt``.

    A lookup with one row per area grows with the data, and Spark's size estimate ignores the replication per
    salt, so a shuffle hash join is used instead of a broadcast. Adaptive query execution alone would not fix a hot
    key, since it cannot split a join whose other side was just aggregated on the same key.

    Exact duplicates get the same salt from any column. If a scan may contain many of them, salt with
    ``spark_partition_id()``, which unlike a random number is stable across task retries.
    """
    salted = df.withColumn(
        "_salt", pmod(xxhash64(salt), lit(DEFAULT_NUM_SALTS)).cast("int")
    )
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(DEFAULT_NUM_SALTS - 1)))
    )
    return salted.join(replicated.hint("shuffle_hash"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    salt: Column | str,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join with hot keys salted in proportion to their row counts, for lookups too large for ``salted_join``.

    The keys of ``df`` are counted first, so it should be cheap to scan twice. Only the hashes of the
    ``MAX_HOT_KEYS`` most frequent keys are broadcast; any key beyond that limit has at most ``1 / MAX_HOT_KEYS``
    of the rows. Unless ``may_broadcast`` is false, Spark also broadcasts a lookup that it estimates to be small.
    """
    key_hash = xxhash64(*keys).alias("_key_hash")
    key_counts = df.groupBy(key_hash).count().filter(col("count") > ROWS_PER_SALT)
    n_salts = least(ceil(col("count") / ROWS_PER_SALT), lit(MAX_SALTS))
    hot_keys = (
        key_counts.orderBy(desc("count"), "_key_hash")
        .limit(MAX_HOT_KEYS)
        .select("_key_hash", n_salts.alias("_salts"))
    )
    salt_count = coalesce("_salts", lit(1))

    def with_salt(side: DataFrame, salt_expr: Column) -> DataFrame:
        with_salt_counts = side.select("*", key_hash).join(
            broadcast(hot_keys), "_key_hash", "left"
        )
        return with_salt_counts.withColumn("_salt", salt_expr).drop(
            "_key_hash", "_salts"
        )

    salted = with_salt(df, pmod(xxhash64(salt), salt_count))
    replicated = with_salt(
        lookup, explode(sequence(lit(0).cast("long"), salt_count - 1))
    )
    return salted.join(
        replicated if may_broadcast else disable_broadcast(replicated),
        [*keys, "_salt"],
        how,
    ).drop("_salt")
