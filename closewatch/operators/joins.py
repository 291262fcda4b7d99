"""Skew-resistant joins for data where one key accounts for a large share of the rows.

A join side is only broadcast after its size has been checked, either by Spark or by this module.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot if sampling estimates at least this many rows and a quarter of an average partition.
# Only the most frequent keys are salted; every other key has less than 0.1% of the rows.
_HOT_KEY_ROW_THRESHOLD = 5000
_MAX_HOT_KEYS = 1000
_SAMPLE_FRACTION = 0.01
_SALTS_PER_PARTITION = 8

_ROW_ID_SQL = "monotonically_increasing_id()"


def lookup(
    facts: DataFrame,
    summary: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join skewed `facts` to a `summary` that was aggregated on the join key.

    Spark broadcasts the summary if it is small enough, and otherwise splits the skewed partitions
    of `facts`. Skew join optimization requires both sides to come directly from a shuffle, but an
    aggregate on the join key would reuse its partitioning. The rebalance hint adds that shuffle.
    """
    return facts.join(summary.hint("rebalance"), on, how)


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame with a flat schema fits the session's broadcast threshold.

    Small file-backed inputs are accepted based on plan statistics. Otherwise the size is computed
    from the data: 8 bytes per column, plus row overhead and string lengths.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if int(str(estimated_bytes)) <= threshold and len(df._jdf.inputFiles()):
        return True
    string_cols = [name for name, sql_type in df.dtypes if sql_type == "string"]
    sizes = [
        str(8 + 8 * len(df.columns)),
        *(f"coalesce(octet_length({c}), 0)" for c in string_cols),
    ]
    return (
        df.selectExpr(f"coalesce(sum({' + '.join(sizes)}), 0)").first()[0] <= threshold
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized DataFrame if it fits the session's broadcast threshold.

    Spark overestimates the size of data derived from a large input, and has already shuffled the
    other side when runtime statistics arrive. If `df` is too large, skew is handled as in `lookup`.
    """
    return F.broadcast(df) if _fits_broadcast(df) else df


def _hot_key_salt_counts(facts: DataFrame, key: Column) -> dict[int, int]:
    """Return the number of salt buckets per hot value of `key`, proportional to its frequency."""
    counts = (
        facts.select(key.alias("key"))
        .sample(_SAMPLE_FRACTION, seed=1)
        .rollup("key")
        .count()
    )
    frequent_keys = counts.filter(
        F.col("count") >= _HOT_KEY_ROW_THRESHOLD * _SAMPLE_FRACTION
    )
    sample_counts = dict(
        frequent_keys.orderBy(F.desc("count"), "key").take(_MAX_HOT_KEYS + 1)
    )
    total = sample_counts.pop(None, 0)
    num_buckets = _SALTS_PER_PARTITION * int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt_counts = {
        value: num_buckets * count // total for value, count in sample_counts.items()
    }
    return {value: count for value, count in salt_counts.items() if count > 1}


def salted_join(
    facts: DataFrame,
    right: DataFrame,
    on: list[str],
    how: str,
    row_id: str = _ROW_ID_SQL,
) -> DataFrame:
    """Join with salting to spread each hot key of `facts` across multiple tasks.

    Supports inner joins and all left join types. Spark detects skew by compressed partition size,
    so it misses large runs of identical rows. Sampling affects only partitioning, not the result.

    `row_id` is a SQL expression that distinguishes rows and must be stable across task retries.
    The default, the row position, is stable only if `facts` is materialized or read from files.
    """
    # Equal keys must have the same hash on both sides, even if one side has wider types.
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(facts.schema[name].dataType) for name in on)
    )
    hot_keys = _hot_key_salt_counts(facts, key_hash)
    if not hot_keys:
        return facts.join(right, on, how)
    salt_map = F.expr(
        f"map({', '.join(f'{value}L, {count}' for value, count in hot_keys.items())})"
    )
    num_salts = F.when(key_hash.isin(list(hot_keys)), salt_map[key_hash]).otherwise(1)
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.expr(f"hash({row_id})"), num_salts)
    )
    replicated_right = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_right, [*on, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    facts: DataFrame,
    right: DataFrame,
    on: list[str],
    how: str,
    row_id: str = _ROW_ID_SQL,
) -> DataFrame:
    """Broadcast join a stored or materialized `right` if it is small, else use `salted_join`."""
    if _fits_broadcast(right):
        return facts.join(F.broadcast(right), on, how)
    return salted_join(facts, right, on, how, row_id)


class KeyFilter:
    """Semi-join filter on `keys`, applied at the stage of a job where it is cheapest.

    Call `early` on the scanned input and `late` after aggregation. Keys small enough to broadcast
    are applied in `early`. Larger key sets are deferred to `late` to avoid shuffling the full,
    possibly skewed, input.
    """

    def __init__(self, keys: DataFrame) -> None:
        self._keys = keys
        self._small = _fits_broadcast(keys)

    def early(self, df: DataFrame) -> DataFrame:
        if not self._small:
            return df
        return df.join(F.broadcast(self._keys), self._keys.columns, "left_semi")

    def late(self, df: DataFrame) -> DataFrame:
        if self._small:
            return df
        filtered = lookup(df, self._keys.distinct(), self._keys.columns, "left_semi")
        return filtered.select(*df.columns)
