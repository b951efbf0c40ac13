"""Tests for SimHash near-duplicate detection, Hamming distance search and connected components."""

from __future__ import annotations

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from tallyhouse.llm import components, pigeonhole, queries, simhash
from tallyhouse.scratch import stage
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SAMPLE_DIR,
    create_documents_df,
    generate_prose,
    sample_texts,
    with_conflicting_columns,
)
from tests.support import create_df, rows


def expected_groups(texts):
    fingerprints = {
        doc_id: brute_force.compute_simhash(text or "")
        for doc_id, text in texts.items()
    }
    groups = brute_force.find_components(
        fingerprints, brute_force.find_hamming_pairs(fingerprints, 3)
    )
    return [(doc_id, fingerprints[doc_id], groups[doc_id]) for doc_id in fingerprints]


def test_fingerprints_and_groups_match_reference_for_edge_case_and_long_texts(spark):
    rng = Random(9)
    words = generate_prose(rng, 600).split()
    edited_texts = [
        " ".join([*words[:index], "Other", *words[index + 1 :]])
        for index in range(0, 600, 20)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a B",
        "É a b",
        "é a b",
        "a b c d",
        *edited_texts,
        "to and fro " * 23_000,
    ]
    groups = rows(
        simhash.find_near_duplicate_groups(
            with_conflicting_columns(create_documents_df(spark, texts))
        )
    )
    assert [
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in groups
    ] == expected_groups(dict(enumerate(texts)))
    assert (
        len({fingerprint for _, fingerprint, _ in groups})
        > len({group for _, _, group in groups}) + 5
    )


@pytest.mark.parametrize(
    ("max_distance", "partitions", "slice_rows"),
    [(3, 4, 16), (3, 2, 999), (5, 3, 50), (0, 2, 8)],
)
def test_hamming_edges_preserve_components_for_skewed_fingerprints(
    spark, monkeypatch, max_distance, partitions, slice_rows
):
    rng = Random(partitions)
    fingerprints = {
        rng.getrandbits(64) & mask
        for mask in (2**64 - 1, 2**14 - 1, 0xFF << 56 | 0xFF)
        for _ in range(150)
    }
    for _ in range(500):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_distance + 1))
        )
        fingerprints.add(rng.choice(sorted(fingerprints)) ^ flip_mask)
    signed_fingerprints = sorted(
        (value + 2**63) % 2**64 - 2**63 for value in fingerprints
    )
    monkeypatch.setattr(pigeonhole, "partition_count", lambda *_: partitions)
    nodes = stage(
        create_df(
            spark, [{"node": value} for value in signed_fingerprints], "node BIGINT"
        )
    )
    edges = rows(
        pigeonhole.find_hamming_edges(nodes, max_distance, slice_rows, probe_cost=0.1)
    )
    expected_pairs = brute_force.find_hamming_pairs(
        {value: value for value in signed_fingerprints}, max_distance
    )
    assert brute_force.find_components(
        signed_fingerprints, edges
    ) == brute_force.find_components(signed_fingerprints, expected_pairs)


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(3, 5, 40)).cumsum(axis=1) ** 3
    costs[:, 0] = 0
    thresholds = pigeonhole.allocate_thresholds(costs)
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    for query in range(40):
        best_allocation = min(
            valid_allocations,
            key=lambda allocation, query=query: costs[
                range(3), allocation, query
            ].sum(),
        )
        assert tuple(thresholds[:, query] + 1) == best_allocation


def test_correlated_bits_share_partition_and_partitions_widen_with_corpus_size():
    rng = np.random.default_rng(1)
    bits = (
        np.tile(rng.random((2000, 4)) < 0.5, 16) ^ (rng.random((2000, 64)) < 0.2)
    ).astype(int)
    groups = pigeonhole.group_correlated_bits(bits.T @ bits, 2000, 4)
    assert sorted(map(sorted, groups)) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]
    assert [
        pigeonhole.partition_count(count, 3, 100) for count in (10**5, 10**11)
    ] == [4, 2]


def test_finds_components_of_path_and_star_graphs_without_local_contraction(
    spark, monkeypatch
):
    uncontracted_exprs = (
        "greatest(node, parent) AS node",
        "least(node, parent) AS parent",
    )
    monkeypatch.setattr(
        components,
        "map_batches",
        lambda edges_df, *_: edges_df.selectExpr(*uncontracted_exprs),
    )
    nodes = Random(10).sample(range(-500, 500), 300)
    star_edges = ((nodes[100], node) for node in nodes[101:200])
    edges = [*pairwise(nodes[:100]), *star_edges, *pairwise(sorted(nodes[200:290]))]
    nodes_df = create_df(
        spark,
        [{"node": node, "smallest_id": -node} for node in nodes],
        "node BIGINT, smallest_id BIGINT",
    )
    staged_edges = stage(
        create_df(
            spark,
            [{"node": a, "parent": b} for a, b in edges * 2],
            "node BIGINT, parent BIGINT",
        )
    )
    expected = brute_force.find_components(
        (-node for node in nodes), ((-a, -b) for a, b in edges)
    )
    assert (
        dict(
            rows(
                components.assign_component_ids(nodes_df, staged_edges),
                "smallest_id",
                "component_id",
            )
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    first, second, third = (generate_prose(Random(seed), 50) for seed in range(3))
    texts = [first, first.upper(), first, first, second, second, third, third, None, ""]
    input_df = with_conflicting_columns(
        create_documents_df(spark, texts, [1, 1, 2, None, None, None, 3, 4, 5, 6])
    )
    deduplicated_df = simhash.drop_near_duplicates(input_df)
    assert rows(deduplicated_df, "doc_id", "text") == [
        (None, second),
        (1, first.upper()),
        (3, third),
        (5, None),
    ]
    assert deduplicated_df.columns == input_df.columns
    assert rows(simhash.drop_near_duplicates(create_documents_df(spark, []))) == []


def test_query_matches_reference_on_sample_data(spark):
    expected = [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in expected_groups(sample_texts())
    ]
    assert rows(queries.simhash_groups(spark, SAMPLE_DIR)) == expected
