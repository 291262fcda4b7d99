"""Tests for the named corpus queries and the pipeline. Credentials and noisy text are synthetic."""

import hashlib
import zlib
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from closewatch.llm import queries, queries_sql
from tests.builders import values
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_document_table,
    documents,
    apply_random_edits,
    generate_text,
    write_table,
)

QUERIES = [
    queries.language_model_scores,
    queries.toxicity_scores,
    queries.bpe_round_trip,
    queries.archived_pages,
    queries.benchmark_contamination,
    queries.balanced_shards,
    queries.secret_findings,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.near_duplicate_groups,
    corpus_pipeline.run,
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows(spark, sample_dir, tmp_path, query):
    for name in ("documents", "labels", "pages", "benchmark"):
        schema = pq.read_schema(Path(sample_dir, f"{name}.parquet"))
        write_table(tmp_path, name, schema.empty_table())
    assert query(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("query", "label", "folds", "remainder"),
    [
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 3, 1),
    ],
)
def test_predicts_held_out_labels(spark, sample_dir, query, label, folds, remainder):
    labels = queries.read_table(spark, sample_dir, "labels")
    rows = query(spark, sample_dir).join(labels, "doc_id").collect()
    for row in rows:
        assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == remainder)
    correct = [row.predicted == row[label] for row in rows if row.held_out]
    assert sum(correct) >= 0.95 * len(correct)


@pytest.mark.parametrize(
    "name", ["archived_pages", "benchmark_contamination", "near_duplicate_groups"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    result = getattr(queries, name)(spark, sample_dir)
    assert_matches_sql(result, getattr(queries_sql, name.upper()), sample_dir)


def test_digests_match_serialised_operator_results(spark, tmp_path):
    text = f"é token={'a' * 24} Bearer {'Z' * 20}"
    write_table(tmp_path, "documents", make_document_table([text, None, "A b"]))
    write_table(
        tmp_path, "benchmark", pa.table({"item_id": [9, 10], "text": ["a", "b"]})
    )
    data_dir, empty_digest = str(tmp_path), sha256("")

    base_findings = "assign:2:32,hex:8:32"
    assert values(queries.secret_findings(spark, data_dir))[:2] == [
        (
            0,
            1,
            0,
            1,
            sha256(base_findings),
            f"{base_findings},bearer:33:60",
            "assign:8:32,hex:8:32,bearer:40:60",
        ),
        (1, 0, 0, 0, empty_digest, "", ""),
    ]
    assert values(queries.benchmark_contamination(spark, data_dir))[1:] == [
        (1, 0, 0, 0, empty_digest, False),
        (2, 2, 2, 2, sha256("10,9"), True),
    ]
    assert values(queries.bpe_round_trip(spark, data_dir))[1:] == [
        (1, 0, empty_digest, empty_digest),
        (2, 2, sha256("320 321"), sha256("a</w> b</w>")),
    ]
    assert values(
        queries.balanced_shards(spark, data_dir), "doc_id", "size", "text_crc32"
    )[:2] == [
        (0, 62, zlib.crc32(text.encode())),
        (1, 1, 0),
    ]


@pytest.mark.parametrize(("number", "rows"), list(enumerate([2, 4, 5, 5, 5])))
def test_stage_handles_nulls_and_duplicate_rows(spark, sample_dir, number, rows):
    long_text = generate_text(Random(2), 20_000)
    nulls = [None] * 5
    docs = documents(
        spark, [None, None, "", long_text, long_text], nulls, lang=nulls, source=nulls
    )
    _, stage = corpus_pipeline.STAGES[number]
    assert len(stage(spark, docs, sample_dir).collect()) == rows


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = Random(1)
    clean_texts = [generate_text(rng, 120) for _ in range(40)]
    passage = generate_text(rng, 20)
    text_with_secret = f"{generate_text(rng, 120)} password=made-up"
    rejected_texts = [
        clean_texts[0],
        apply_random_edits(rng, clean_texts[1], 1),
        generate_text(rng, 120).upper(),
    ]
    rejected_texts += [f"{generate_text(rng, 100)} {passage}", *EDGE_CASE_TEXTS]
    texts = [
        *clean_texts,
        generate_text(rng, 20_000),
        text_with_secret,
        *rejected_texts,
        clean_texts[2],
    ]
    ids = [*range(len(texts) - 1), 2]
    write_table(tmp_path, "benchmark", pa.table({"item_id": [1], "text": [passage]}))
    input_docs = docs = documents(spark, texts, ids, source=[None] * len(texts))

    counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_docs.dtypes
        counts.append(docs.count())

    expected_texts = [*texts[:41], text_with_secret.replace("made-up", "[REDACTED]")]
    assert counts == [46, 43, 42, 42]
    assert values(docs, "doc_id", "text") == list(enumerate(expected_texts))
    assert column(docs, "n_chars") == list(map(len, expected_texts))

    input_docs.write.parquet(str(tmp_path / "documents.parquet"))
    encoded = (
        queries.load_word_vocabulary().encode(pa.array(expected_texts)).to_pylist()
    )
    assert column(corpus_pipeline.run(spark, str(tmp_path)), "ids") == encoded
