"""Shared DataFrame helpers for the corpus operators."""

from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closewatch.session import new_scratch_path, session_setting

DOC_ID = ("doc_id",)

# At a few numeric columns per row, the broadcast hash table takes tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def passthrough_columns(keep: Sequence[str], result_cols: Iterable[str]) -> list[str]:
    """Return the names in `keep` that do not collide with a result column, ignoring case."""
    reserved = {name.lower() for name in result_cols}
    return [name for name in keep if name.lower() not in reserved]


class PassthroughColumns:
    """Temporarily aliases passthrough columns to avoid collisions with an operator's columns."""

    def __init__(self, keep: Sequence[str], result_cols: Sequence[str]) -> None:
        self._names = passthrough_columns(keep, result_cols)
        self._results = result_cols
        self.aliases = [f"kept_{i}" for i in range(len(self._names))]

    def columns(self) -> list[Column]:
        return [
            named(name).alias(alias) for name, alias in zip(self._names, self.aliases)
        ]

    def finish(self, df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
        """Restore the passthrough column names, then append all result columns or a `subset`."""
        result_cols = subset or self._results
        return df.select(*self.aliases, *result_cols).toDF(*self._names, *result_cols)


def pack_row(docs: DataFrame) -> DataFrame:
    """Select `text` and pack the other columns into a `row` struct to avoid name collisions."""
    row = F.struct(*map(named, docs.columns)).withField("text", F.lit(""))
    return docs.select("text", row.alias("row"))


def unpack_row(packed_df: DataFrame, text: Column) -> DataFrame:
    """Restore the columns packed by `pack_row`, using the given expression for `text`."""
    return packed_df.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each action's shuffle files as soon as it ends."""
    return session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def materialize_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as Parquet in the shared scratch directory and read it back.

    Unlike a checkpoint, the output is compressed and supports column pruning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    with shuffle_cleanup(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_keys_if_small(keys: DataFrame) -> DataFrame:
    """Hint a broadcast join if `keys` is small enough, and a sort-merge join otherwise.

    Broadcasting avoids shuffling the texts on the other side of the join. This triggers a count,
    and expects `keys` to be narrow and already materialized.
    """
    return (
        F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys.hint("merge")
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each of the `spans` in `text` with `replacement`. Null text stays null.

    `spans` is an array of structs with `start` and an exclusive `end`, in code points. Spans may be
    in any order; overlapping or adjacent spans are merged.
    """

    # With starts and ends sorted independently, each gap runs from an end to the next start.
    def get_uncovered_segments(chars: Column) -> Column:
        gaps = F.arrays_zip(
            F.array_prepend(F.sort_array(spans["end"]), 0).alias("start"),
            F.array_append(F.sort_array(spans["start"]), F.size(chars)).alias("end"),
        ).cast("array<struct<start: int, end: int>>")
        valid_gaps = F.filter(
            gaps, lambda gap, i: (gap.end > gap.start) | i.isin(0, F.size(spans))
        )
        return F.transform(
            valid_gaps,
            lambda gap: F.array_join(
                F.slice(chars, gap.start + 1, gap.end - gap.start), ""
            ),
        )

    replaced = F.array_join(
        bind(F.split(text, ""), get_uncovered_segments), replacement
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
