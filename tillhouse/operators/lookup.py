"""Join a large, possibly skewed DataFrame to a lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import all_not_null
from tillhouse.operators.frames import materialize, materialize_with_size

BROADCAST_BYTES_SETTING = "spark.tillhouse.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_SAMPLE_FRACTION = 0.01
_MIN_ROWS_PER_SALT = 64
# Salts are hash-partitioned, so an even distribution needs several salts per task.
_SALTS_PER_TASK = 8
_BYTES_PER_BROADCAST_ID = 32


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def prefilter_by_join_key(table: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Semi-join ``table`` to ``df`` on an integer ``key`` to reduce a later join's shuffle.

    The table is returned unchanged if ``df`` has too many keys to broadcast.
    """
    if df.count() * _BYTES_PER_BROADCAST_ID > _get_broadcast_threshold(df):
        return table
    return table.join(F.broadcast(df.select(key)), key, "left_semi").select(
        table.columns
    )


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    counts: DataFrame,
    how: str = "left",
    use_hash_join: bool = False,
) -> DataFrame:
    """Run a shuffle join, salting hot keys to distribute their rows across tasks.

    ``counts`` holds the join keys and an approximate row ``count`` for each. It only affects load
    balancing, but must be deterministic. ``salt_by`` names a column that varies within a key. The
    salt is a hash of that column, so a retried task sends each row to the same partition. Only the
    1,000 most frequent keys are broadcast.

    With ``use_hash_join``, each task holds its partition of ``table`` in memory and skips the sort.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent_keys = counts.filter(F.col("count") > _MIN_ROWS_PER_SALT)
    salts_per_key = F.least(
        F.ceil(F.col("count") / _MIN_ROWS_PER_SALT),
        F.lit(num_partitions * _SALTS_PER_TASK),
    )
    top_keys = frequent_keys.orderBy(F.desc("count"), *keys).limit(_MAX_HOT_KEYS)
    hot_keys = F.broadcast(
        top_keys.select(*keys, salts_per_key.cast("int").alias("_ways"))
    )

    num_salts = F.coalesce("_ways", F.lit(1))
    # Null keys never match, so they can go to any partition.
    row_num_salts = F.when(all_not_null(*keys), num_salts).otherwise(num_partitions)
    salted = df.join(hot_keys, list(keys), "left").withColumn(
        "_salt", F.pmod(F.hash(salt_by), row_num_salts)
    )
    replicated = table.join(hot_keys, list(keys), "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    if use_hash_join:
        replicated = replicated.hint("shuffle_hash")
    return (
        salted.drop("_ways")
        .join(replicated.drop("_ways"), [*keys, "_salt"], how)
        .drop("_salt")
    )


class Lookup:
    """A lookup table that is materialized and sized once, then joined to DataFrames on ``keys``.

    Tables within the broadcast threshold are broadcast; larger ones use ``salted_join``. If
    available, pass that join's ``counts`` as a DataFrame or as the name of a column in the table;
    otherwise they are estimated by sampling the input. ``unique`` keys partition the table evenly,
    which allows a shuffle hash join when the partitions are small. The result is the same.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        counts: DataFrame | str | None = None,
        unique: bool = False,
    ):
        self.keys, self._unique = list(keys), unique
        self.table, self.size = materialize_with_size(table)
        self.is_small = self.size.bytes <= _get_broadcast_threshold(table)
        self._counts = counts
        if isinstance(counts, str):
            self._counts = self.table.select(*self.keys, F.col(counts).alias("count"))
            self.table = self.table.drop(counts)

    def attach(self, df: DataFrame, salt_by: str, how: str = "left") -> DataFrame:
        """Add the lookup table's columns to ``df`` with a ``left`` or ``inner`` join.

        ``salt_by`` names a column that varies within a join key, such as a row id.
        """
        if self.is_small:
            return df.join(F.broadcast(self.table), self.keys, how)
        counts = self._estimated_counts(df) if self._counts is None else self._counts
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partition_is_small = (
            self.size.bytes <= num_partitions * _get_broadcast_threshold(df)
        )
        use_hash_join = self._unique and partition_is_small
        return salted_join(
            df, self.table, self.keys, salt_by, counts, how, use_hash_join
        )

    def _estimated_counts(self, df: DataFrame) -> DataFrame:
        sample = df.select(self.keys).sample(_SAMPLE_FRACTION, seed=0)
        counts = sample.groupBy(*self.keys).agg(
            (F.count("*") / _SAMPLE_FRACTION).alias("count")
        )
        return materialize(counts.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS))
