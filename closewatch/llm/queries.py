"""Queries that apply each corpus operator to a full table, as functions of `(spark, data_dir)`.

Long outputs, such as token ids and spans, are reduced to digests so that runs can be compared.
"""

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closewatch.llm import (
    bpe,
    decontamination,
    jaccard,
    quality_rules,
    secret_scan,
    warc,
)
from closewatch.llm.content_archive import ContentArchive
from closewatch.llm.examples import sample_examples, labelled_texts
from closewatch.llm.frames import text_or_empty
from closewatch.llm.language_model import LanguageModel
from closewatch.llm.quality_classifier import NeighbourModel, score_quality
from closewatch.llm.resharding import Shards, document_size_bytes
from closewatch.llm.toxicity import ToxicityModel, score_toxicity
from closewatch.session import new_scratch_path

_ID_AND_FOLD = ("doc_id", "held_out")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_word_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the lowercase vocabulary with word-end markers from `tokenizer_dir` or TOKENIZER_DIR."""
    return bpe.Vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def _as_strings(column_name: str) -> Column:
    return F.col(column_name).cast("array<string>")


def _sha256_of_array(strings: Column, separator: str) -> Column:
    return F.sha2(F.array_join(strings, separator), 256)


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Check whether the CRC32 of `doc_id` modulo `n_folds` equals `fold`. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _documents(spark: SparkSession, data_dir: str, held_out: Column) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", "text", held_out.alias("held_out"))


def _training_labels(
    spark: SparkSession, data_dir: str, label: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return labels.select("doc_id", F.col(label).alias("label"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out one seventh from training."""
    docs = _documents(spark, data_dir, _is_held_out(7, 2))
    return LanguageModel.fit(docs.filter("NOT held_out")).score(docs, keep=_ID_AND_FOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the labels from training."""
    held_out = _is_held_out(5, 0)
    docs = _documents(spark, data_dir, held_out)
    labels = _training_labels(spark, data_dir, "toxic", held_out)
    model = ToxicityModel.fit(
        labelled_texts(docs, labels), sample_examples(docs, labels)
    )
    return score_toxicity(docs, model, keep=_ID_AND_FOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one third of the labels from training."""
    held_out = _is_held_out(3, 1)
    docs = _documents(spark, data_dir, held_out)
    labels = _training_labels(spark, data_dir, "quality", held_out)
    model = NeighbourModel.fit(docs, sample_examples(docs, labels))
    return score_quality(docs, model, keep=_ID_AND_FOLD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store pages in a content-addressed archive, rebuild WARC files, and list their pages."""
    scratch_dir = new_scratch_path(spark, "archive")
    pages = read_table(spark, data_dir, "pages")
    archive = ContentArchive.of_pages(
        pages, f"{scratch_dir}/content", datetime.now(UTC)
    )
    warc.write_warc(archive.records(), f"{scratch_dir}/files")
    return warc.list_pages(warc.read_warc(spark, f"{scratch_dir}/files"))


def balanced_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Reshard the table into equal-sized shards and return each document's shard and slot."""
    source_shards = Shards.of_table(spark, f"{data_dir}/documents.parquet")
    target_shards = source_shards.reshard(
        source_shards.even_capacities(n_shards), new_scratch_path(spark, "shards")
    )
    return target_shards.documents().select(
        "doc_id",
        document_size_bytes().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"), load_word_vocabulary(), decoded=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256_of_array(_as_strings("ids"), " ").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark passages, and which items match."""
    contamination = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256_of_array(F.sort_array(_as_strings("item_ids")), ",").alias(
            "items_sha256"
        ),
        "contaminated",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of the base kinds.

    `spans` covers the full matches, and `secret_spans` only the secret values within them.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column | str, start_field: str = "start") -> Column:
        return F.transform(
            findings,
            lambda finding: F.concat_ws(
                ":", finding.kind, finding[start_field], finding.end
            ),
        )

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        _sha256_of_array(format_spans(filter_by_kind(*base_kinds)), ",").alias(
            "base_sha256"
        ),
        F.array_join(format_spans("findings"), ",").alias("spans"),
        F.array_join(format_spans("findings", "secret_start"), ",").alias(
            "secret_spans"
        ),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and outlier test."""
    return quality_rules.evaluate_quality(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and its number of directly linked documents."""
    return (
        jaccard.JaccardJoin(read_table(spark, data_dir, "documents"))
        .groups()
        .drop("is_first")
    )
