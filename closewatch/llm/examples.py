"""Labelled training data for classifiers, as a full DataFrame or a size-limited sample."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewatch.llm.batches import SLICE_BYTES, slice_batches
from closewatch.llm.frames import (
    broadcast_keys_if_small,
    materialize_to_parquet,
    text_or_empty,
)


@dataclass(frozen=True)
class TrainingExamples:
    """Distinct texts and their 0/1 labels, in a deterministic order based only on the texts."""

    texts: pa.Array
    labels: np.ndarray

    @property
    def prior(self) -> float:
        """The Laplace-smoothed fraction of positive labels, or 0.5 if there are no examples."""
        return (self.labels.sum() + 1) / (len(self.labels) + 2)

    def text_slices(self) -> list[pa.Array]:
        batches = slice_batches([pa.record_batch([self.texts], ["text"])], SLICE_BYTES)
        return [batch.column(0) for batch in batches] or [self.texts]


def _usable(labels: DataFrame) -> DataFrame:
    return labels.select("doc_id", "label").filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join `docs` with `labels` (`doc_id`, `label`) and return `text` and `label`.

    Null ids and labels other than 0 and 1 are ignored. An id with multiple labels gets the maximum.
    """
    max_labels = (
        _usable(labels).groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.join(
        broadcast_keys_if_small(materialize_to_parquet(max_labels, "labels")), "doc_id"
    ).drop("doc_id")


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_bytes: int = 32 << 20,
) -> TrainingExamples:
    """Sample untruncated texts from `docs` (`doc_id`, `text`) with `labels` (`doc_id`, `label`).

    The sample is limited to `max_examples` texts and `max_bytes` in total. Sampling is hash-based,
    so it is deterministic across runs. Null ids and labels other than 0 and 1 are ignored. A text
    with multiple labels gets the maximum.
    """
    sampled_labels = (
        _usable(labels).orderBy(F.xxhash64("doc_id"), "label").limit(max_examples)
    )
    deduped_df = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("label").cast("int").alias("label"))
        .selectExpr("*", "xxhash64(text) AS draw", "octet_length(text) AS size")
        .filter(F.col("size") <= max_bytes)
    )
    deduped_df = materialize_to_parquet(deduped_df, "examples")
    candidates = (
        deduped_df.select("draw", "size").orderBy("draw").limit(max_examples).toArrow()
    )
    selected_hashes = candidates["draw"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy()) <= max_bytes
    ]
    hash_cutoff = int(selected_hashes.max(initial=np.iinfo(np.int64).min))
    sample = deduped_df.filter(F.col("draw") <= hash_cutoff).toArrow().sort_by("draw")
    return TrainingExamples(sample["text"].combine_chunks(), sample["label"].to_numpy())
