"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import re
from collections.abc import Sequence
from itertools import combinations
from pathlib import Path
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "One two THREE",
    "one two three",
    "ÉCOLE école İ ß\xa0kept\x85whole\x1cword 中文 😀 é",
    "nul\0byte nul\0 nul",
    "x" * 300 + " " + "x" * 299 + "y",
    "a b c a b c a\r\nline\nline\n\n \nline\r\n",
]

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    """score row block bit place spans findings words kept_0 c0 cohort count ids size
    shard slot path digest n_words text_hash origin word label a.b""".split()
)

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_text(rng: Random, n_words: int, alphabet: str = ascii_lowercase) -> str:
    words = (rng.choices(alphabet, k=rng.randint(3, 7)) for _ in range(n_words))
    return " ".join(map("".join, words))


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def make_document_table(
    texts: Sequence[str | None], ids: Sequence | None = None, **columns
) -> pa.Table:
    defaults = {"lang": ["en"] * len(texts), "source": ["web"] * len(texts)}
    return pa.table(
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            **{
                name: pa.array(values, pa.string())
                for name, values in (defaults | columns).items()
            },
            "n_chars": pa.array(
                [None if t is None else len(t) for t in texts], pa.int64()
            ),
        }
    )


def documents(
    spark: SparkSession, texts: Sequence, ids: Sequence | None = None, **columns
):
    """Create a multi-partition documents DataFrame with extra columns to test name collisions."""
    docs = spark.createDataFrame(make_document_table(texts, ids, **columns))
    return docs.select("*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES))


def labels(spark: SparkSession, labels_by_id: dict) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    return spark.createDataFrame(
        pa.table([list(labels_by_id), list(labels_by_id.values())], schema=schema)
    )


def write_table(data_dir: Path, name: str, table: pa.Table) -> None:
    pq.write_table(table, data_dir / f"{name}.parquet")


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column, ordered by `doc_id`."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", name).collect(), key=lambda row: row[0])
    ]


def words_of(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+", fold: bool = True
) -> list[str]:
    return re.findall(
        pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE) if fold else text or ""
    )


def get_shingles(words: Sequence[str], shingle_size: int) -> set[tuple[str, ...]]:
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size, 0) + 1)
        if words
    }


def find_similar_pairs(
    texts: Sequence, shingle_size: int = 5, threshold_pct: int = 80
) -> dict[tuple, tuple]:
    """Return intersection and union sizes of pairs meeting the Jaccard threshold (brute force)."""
    shingle_sets = [get_shingles(words_of(text), shingle_size) for text in texts]
    pairs = {}
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        intersection_size = len(left & right)
        union_size = len(left) + len(right) - intersection_size
        if intersection_size and 100 * intersection_size >= threshold_pct * union_size:
            pairs[i, j] = intersection_size, union_size
    return pairs


def find_connected_components(
    n_nodes: int, edges: Sequence[tuple[int, int]]
) -> list[int]:
    roots = list(range(n_nodes))
    while unmerged_edges := [(i, j) for i, j in edges if roots[i] != roots[j]]:
        for i, j in unmerged_edges:
            roots[i] = roots[j] = min(roots[i], roots[j])
    return roots
