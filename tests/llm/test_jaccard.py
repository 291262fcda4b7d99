"""Test the block-matrix Jaccard join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import chain
from random import Random

import pytest

from closewatch.llm.jaccard import JaccardJoin, JaccardSettings, remove_near_duplicates
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    find_similar_pairs,
    generate_text,
    find_connected_components,
    get_shingles,
    words_of,
)


def make_edge_case_corpus() -> list[str | None]:
    """Build near-threshold clusters, an edit chain, ties, prefixes, boilerplate and templates."""
    rng = Random(1)
    base = generate_text(rng, 100)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 20_000)
    texts = [apply_random_edits(rng, base, rng.randint(0, 3)) for _ in range(150)]
    texts.append(generate_text(rng, 100))
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    prefix_words = generate_text(rng, 60).split()
    texts += [" ".join(prefix_words[:length]) for length in (8, 9, 35, 36, 44, 54, 55)]
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 30))}" for _ in range(60)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 90))) for _ in range(60)]
    for suffix_length in (3, 11, 16):
        template = generate_text(rng, 84)
        texts += [
            f"{template} {generate_text(rng, suffix_length)}" for _ in range(5)
        ] * 2
    texts.append(template)
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 400),
        apply_random_edits(rng, long_text, 600),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "settings",
    [
        JaccardSettings(),
        JaccardSettings(
            shuffle_block_entries=10_000, block_entries=3000, block_rows=20
        ),
        JaccardSettings(width=2, percent=50),
    ],
    ids=["default", "small blocks", "loose"],
)
def test_pairs_and_groups_match_brute_force(spark, settings):
    texts = make_edge_case_corpus()
    shingle_sets = [get_shingles(words_of(text), settings.width) for text in texts]
    edges = find_similar_pairs(texts, settings.width, settings.percent)
    roots = find_connected_components(len(texts), edges)
    degrees = Counter(chain.from_iterable(edges))

    join = JaccardJoin(documents(spark, texts), settings)

    assert values(join.groups()) == [
        (n, len(shingle_sets[n]), roots[n], degrees[n], roots[n] == n)
        for n in range(len(texts))
    ]
    canonical_ids = {shingle_sets.index(shingles) for shingles in shingle_sets}
    assert values(join.pairs()) == [
        (*pair, *edges[pair]) for pair in edges if set(pair) <= canonical_ids
    ]


def test_cluster_pruning_preserves_connected_components(spark):
    texts = make_edge_case_corpus()
    edges = find_similar_pairs(texts)
    roots = find_connected_components(len(texts), edges)
    linked_ids = set(chain.from_iterable(edges))

    join = JaccardJoin(
        documents(spark, texts), JaccardSettings(block_rows=10, crowded_blocks=4)
    )

    assert values(
        join.components(), "doc_id", "component_id", "is_linked", "is_first"
    ) == [(n, roots[n], n in linked_ids, roots[n] == n) for n in range(len(texts))]


def test_connects_large_cluster_without_multiplying_all_blocks(spark, monkeypatch):
    rng = Random(3)
    base = generate_text(rng, 400)
    texts = [apply_random_edits(rng, base, 3) for _ in range(600)]
    original_multiply = JaccardJoin._multiply
    tile_row_counts = []

    def spy_multiply(join, tiles):
        tile_row_counts.extend(row["count"] for row in tiles.count().collect())
        return original_multiply(join, tiles)

    monkeypatch.setattr(JaccardJoin, "_multiply", spy_multiply)
    components = JaccardJoin(
        documents(spark, texts), JaccardSettings(block_rows=20)
    ).components()

    assert values(components, "component_id") == [0] * len(texts)
    # The full matrix product would process each row once for each of the 30 blocks.
    assert sum(tile_row_counts) < 8 * len(texts)


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rng = Random(2)
    text_a, text_b, text_c = (generate_text(rng, 100) for _ in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (7, apply_random_edits(rng, text_a, 1)),
        (None, text_a),
        (7, text_b),
    ]
    rows += [(None, text_c), (None, text_c), (8, None), (9, None), (9, "")]
    ids, texts = zip(*rows)
    docs = documents(spark, texts, ids)

    deduplicated = remove_near_duplicates(docs)

    assert deduplicated.columns == docs.columns
    assert values(deduplicated, "doc_id", "text") == [
        (None, text_c),
        (5, text_a),
        (7, text_b),
        *rows[-3:],
    ]
