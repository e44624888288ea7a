"""Tests for connected components and the tiling of pairwise comparisons within groups."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

from prepwright.llm import components
from prepwright.llm.tiles import assign_pair_tiles
from prepwright.sources.inline import inline_table
from tests.helpers import collect_rows
from tests.llm.corpus import reference_connected_components


def test_chain_and_star_graphs_spanning_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 100)
    rng = random.Random(1)
    ids = rng.sample(range(-5000, 5000), 700)
    edges = [*pairwise(ids[:300]), *((ids[300], leaf) for leaf in ids[301:600])]
    edges += [*zip(ids[600:650], ids[650:], strict=True), *edges[:20]]
    rng.shuffle(edges)

    edges_df = inline_table(
        spark, [(max(edge), min(edge)) for edge in edges], components.EDGE_SCHEMA
    )
    actual = components.connected_components(edges_df).collect()
    expected = reference_connected_components(ids, edges).items()
    assert sorted(map(tuple, actual)) == sorted(
        pair for pair in expected if pair[0] != pair[1]
    )


def test_empty_input_returns_no_components(spark):
    assert components.connected_components(
        inline_table(spark, [], components.EDGE_SCHEMA)
    ).isEmpty()


def test_cross_subgroup_pairs_occur_exactly_once_in_bounded_tiles(spark):
    subgroup_by_id = {
        n: 7 if n < 300 else None if n < 330 else n % 3 for n in range(360)
    }
    rows = [(1, n, 1, subgroup) for n, subgroup in subgroup_by_id.items()] + [
        (2, n, 1, 5) for n in range(400, 450)
    ]
    members_df = inline_table(
        spark, rows, "group bigint, id bigint, weight int, kin bigint"
    )

    tiles = defaultdict(list)
    for row in collect_rows(assign_pair_tiles(members_df, 20)):
        tiles[row["tile"]].append((row["id"], row["side"]))
    pairs = (pair for tile in tiles.values() for pair in combinations(sorted(tile), 2))
    pair_counts = Counter(
        (left, right) for (left, a), (right, b) in pairs if a + b == 0
    )

    for left, right in combinations(subgroup_by_id, 2):
        same_subgroup = (
            subgroup_by_id[left] is not None
            and subgroup_by_id[left] == subgroup_by_id[right]
        )
        assert same_subgroup or pair_counts[left, right] == 1
    assert not any(right < 300 or left >= 400 for left, right in pair_counts)
    assert max(map(len, tiles.values())) < 70
