"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mask secrets, and tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the table directory. All but the last
preserve the `documents` schema. `run` materializes each result as Parquet in shared storage and
passes that table to the next stage, so losing an executor only reruns tasks of the current stage.

Every stage processes texts without truncation, treats null text as empty, and returns no rows for
empty input. Nulls in other columns and extra columns of any name pass through unchanged. Only
`deduplicate` distinguishes between duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closewatch.llm import bpe, decontamination, jaccard, quality_rules, secret_scan
from closewatch.llm.frames import materialize_to_parquet
from closewatch.llm.queries import read_table, load_word_vocabulary


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short (including null and empty) texts, repetitive texts, and robust outliers."""
    return quality_rules.remove_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per cluster.

    Null IDs sort last. Texts with no words are not considered duplicates and are all kept.
    """
    return jaccard.remove_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with `benchmark` passages."""
    return decontamination.remove_contaminated_documents(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and adjust `n_chars` by the change in length. No documents are dropped."""
    length_offset_df = docs.withColumn(
        "n_chars", F.col("n_chars") - F.zeroifnull(F.length("text"))
    )
    masked_df = secret_scan.redact_secrets(length_offset_df)
    return masked_df.withColumn(
        "n_chars", F.col("n_chars") + F.zeroifnull(F.length("text"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids`, token count, and SHA-256 hash of the decoded text."""
    encoded_df = bpe.encode(
        docs, load_word_vocabulary(), decoded=True, keep=["doc_id", "lang", "source"]
    )
    return encoded_df.withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    ).drop("decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", mask_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
