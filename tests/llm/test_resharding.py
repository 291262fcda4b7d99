"""Test the min-cost flow against brute force, and check the rows of resharded files."""

from itertools import permutations
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closewatch.llm.resharding import (
    ShardFile,
    Shards,
    _compute_shard_quotas,
    moved_bytes,
)
from closewatch.llm.transport import solve_min_cost_transport
from tests.builders import values
from tests.llm.corpus import EDGE_CASE_TEXTS, make_document_table, write_table

AMOUNTS = st.lists(st.integers(0, 2), min_size=3, max_size=3)


@given(AMOUNTS, AMOUNTS, st.lists(st.integers(0, 9), min_size=9, max_size=9))
@settings(deadline=None, database=None, max_examples=300)
def test_min_cost_flow_matches_brute_force(supply, capacity, flat_costs):
    supply, capacity = sorted([supply, capacity], key=sum)
    costs = np.reshape(flat_costs, (3, 3))
    flow = solve_min_cost_transport(supply, capacity, costs)

    sources, targets = (
        np.repeat(range(3), amounts).tolist() for amounts in (supply, capacity)
    )
    min_cost = min(
        sum(costs[pair] for pair in zip(sources, x)) for x in set(permutations(targets))
    )
    assert (flow * costs).sum() == min_cost
    assert (
        flow.sum(1).tolist() == supply
        and (flow.sum(0) <= capacity).all()
        and flow.min() >= 0
    )


def test_plan_for_thousands_of_shards_moves_only_surplus():
    rng = Random(2)
    files = [
        ShardFile(n, f"file-{n}", 1, rng.randint(1, 1 << 30)) for n in range(30_000)
    ]
    original = Shards(None, files)
    capacities = original.even_capacities(2000)

    quotas = _compute_shard_quotas(files, capacities, moved_bytes)

    transfers = [transfer for quota in quotas.values() for transfer in quota.items()]
    assert np.bincount(*zip(*transfers)).tolist() == capacities
    assert all(quotas[file.path] == {file.shard: file.size} for file in files[:2000])
    assert sum(len(quota) > 1 for quota in quotas.values()) < 2000


def stored(spark, directory: Path, *files: list) -> Shards:
    directory.mkdir()
    for file_index, texts in enumerate(files):
        ids = range(1000 * file_index, 1000 * file_index + len(texts))
        extra_columns = dict.fromkeys(
            ["shard", "size", "path", "_metadata"], ["extra"] * len(texts)
        )
        write_table(
            directory,
            f"odd [{file_index}] name",
            make_document_table(texts, ids, **extra_columns),
        )
    return Shards.of_table(spark, str(directory))


def sizes(shards: Shards) -> list[int]:
    return np.bincount(
        *zip(*((file.shard, file.size) for file in shards.files))
    ).tolist()


def test_reshard_moves_only_surplus_and_reuses_unchanged_files(spark, tmp_path):
    original = stored(
        spark, tmp_path / "old", *(["123456789"] * n_rows for n_rows in (70, 30, 20))
    )

    resharded = original.reshard(original.even_capacities(4), str(tmp_path / "new"))

    before, after = (
        dict(values(shards.documents(), "doc_id", "shard"))
        for shards in (original, resharded)
    )
    assert sizes(resharded) == [300] * 4
    assert sum(before[doc_id] != after[doc_id] for doc_id in before) == 40
    assert set(original.files) & set(resharded.files) == set(original.files[1:])

    loaded = Shards.load(spark, str(tmp_path / "new"))
    assert values(loaded.documents()) == values(resharded.documents())
    assert loaded.reshard([300] * 4, str(tmp_path / "again")).files == loaded.files


def test_reshard_avoids_expensive_routes_and_rejects_insufficient_capacity(
    spark, tmp_path
):
    original = stored(spark, tmp_path / "old", *(["1"] * n_rows for n_rows in (40, 30)))

    def rack_aware_cost(old_shard: int, new_shards: np.ndarray) -> np.ndarray:
        return np.select(
            [new_shards == old_shard, old_shard + new_shards == 3], [0, 1], 10
        )

    resharded = original.reshard(
        [40, 20, 40, 40], str(tmp_path / "new"), rack_aware_cost
    )

    routes = set(values(resharded.documents(), "doc_id DIV 1000", "shard"))
    assert routes == {(0, 0), (0, 3), (1, 1), (1, 2)}
    with pytest.raises(ValueError, match="capacity"):
        original.reshard([139], str(tmp_path / "small"))


@pytest.mark.parametrize("n_shards", [2, 8])
def test_preserves_edge_case_rows_in_balanced_shards_with_contiguous_slots(
    spark, tmp_path, n_shards
):
    rng = Random(1)
    skewed_texts = ["é" * int(rng.paretovariate(2) * 20) for _ in range(3000)]
    files = [*skewed_texts, "x" * 20_000], EDGE_CASE_TEXTS, [], ["same"] * 900, [None]
    original = stored(spark, tmp_path / "old", *files)

    resharded = original.reshard(
        original.even_capacities(n_shards), str(tmp_path / "new")
    )

    columns = ("doc_id", "text", "n_chars", "size", "path")
    assert values(resharded.documents(), *columns) == values(
        original.documents(), *columns
    )
    assert sizes(resharded) == pytest.approx(
        [original.size / n_shards] * n_shards, rel=0.01
    )
    assignments = values(resharded.documents(), "shard", "slot")
    counts = np.bincount([shard for shard, _ in assignments])
    assert assignments == [
        (shard, slot) for shard in range(n_shards) for slot in range(counts[shard])
    ]
