"""Tests for packing documents into token sequences."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pytest

from tallyhouse.llm import packing, queries
from tallyhouse.llm.cutting_stock import (
    find_best_configurations,
    filled,
    plan_bins,
    solve_relaxation,
)
from tallyhouse.llm.tokenizing import DocumentEncoder, resolve_vocabulary_path
from tests.llm.brute_force import best_fit_decreasing, encode_text
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SAMPLE_DIR,
    create_documents_df,
    generate_prose,
    sample_texts,
    with_conflicting_columns,
)
from tests.support import create_df, rows

VOCABULARY = "word_bpe_49k.json"


def validate_and_count_bins(histogram, capacity):
    """Assert that the plan respects capacity and has exactly one slot per item, then return its bin count."""
    plan = plan_bins(histogram, capacity)
    slot_counts = Counter()
    for configuration, num_bins in plan.items():
        assert num_bins > 0 and filled(configuration) <= capacity
        slot_counts.update(
            {length: count * num_bins for length, count in configuration}
        )
    assert slot_counts == Counter(histogram)
    return sum(plan.values())


def validate_and_count_sequences(packed_df, capacity):
    """Assert that each sequence is contiguous from offset 0 and within capacity, then return the sequence count."""
    placements = rows(packed_df, "sequence_id", "offset", "length")
    for _, pieces in groupby(placements, key=lambda piece: piece[0]):
        end = 0
        for _, offset, length in pieces:
            assert offset == end
            end += length
        assert end <= capacity
    return len({piece[0] for piece in placements})


def test_pricing_finds_best_configuration_for_each_length():
    prices = np.random.default_rng(0).random(13) * np.array(
        [0, 0, 1, 1, 0, 1, 0, 1, 0, 0, 0, 1, 0]
    )

    def max_value(capacity):
        return max(
            [
                0,
                *(
                    prices[length] + max_value(capacity - length)
                    for length in range(1, capacity + 1)
                    if prices[length]
                ),
            ]
        )

    configurations = find_best_configurations(
        prices, (prices > 0) / 5, 1e-6, np.random.default_rng(0)
    )
    values = [
        sum(prices[length] * count for length, count in configuration)
        for configuration in configurations
    ]
    assert values == pytest.approx(
        [prices[length] + max_value(12 - length) for length in (2, 3, 5, 7, 11)]
    )


def test_linear_program_finds_optimum_missed_by_greedy_packing():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    demand = np.zeros(101, int)
    demand[list(histogram)] = list(histogram.values())
    assert sum(solve_relaxation(demand).values()) == pytest.approx(900, rel=0.005)
    assert (
        validate_and_count_bins(histogram, 100),
        best_fit_decreasing(Counter(histogram).elements(), 100),
    ) == (900, 1100)


@pytest.mark.parametrize("scale", [1, 10**7], ids=["thousands", "tens_of_billions"])
def test_plan_is_near_optimal_for_lognormal_lengths_at_any_scale(scale):
    lengths = Counter(
        (
            np.random.default_rng(1).lognormal(4.5, 1, 5000).astype(int) % 512 + 1
        ).tolist()
    )
    histogram = {length: count * scale for length, count in lengths.items()}
    lower_bound = math.ceil(
        sum(length * count for length, count in histogram.items()) / 512
    )
    assert validate_and_count_bins(histogram, 512) <= lower_bound * 1.001


def test_relaxation_covers_lognormal_demand_with_near_minimal_bins():
    demand = np.bincount(
        np.random.default_rng(2).lognormal(4.5, 1, 10**6).astype(int) % 512 + 1
    )
    solution = solve_relaxation(demand)
    covered = np.zeros(513)
    for configuration, num_bins in solution.items():
        for length, count in configuration:
            covered[length] += num_bins * count
    assert np.maximum(demand - covered, 0).sum() < 0.005 * demand.sum()
    assert sum(solution.values()) == pytest.approx(
        demand @ np.arange(513) / 512, rel=0.002
    )


def test_small_histograms_produce_valid_plans():
    rng = Random(14)
    for capacity in (1, 2, 7, 30) * 10:
        lengths = rng.choices(range(1, capacity + 1), k=rng.randint(0, 25))
        assert validate_and_count_bins(
            Counter(lengths), capacity
        ) <= best_fit_decreasing(lengths, capacity)


def test_sequences_contain_each_row_once_and_split_only_long_documents(spark):
    rng = Random(15)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_prose(rng, 5000),
        *(generate_prose(rng, n % 25) for n in range(200)),
    ]
    doc_ids, texts = [*range(len(texts)), 4, None], [*texts, texts[4], "no id"]
    encoder = DocumentEncoder.from_file(resolve_vocabulary_path(VOCABULARY), 0)
    pieces_df = packing.split_into_pieces(
        with_conflicting_columns(create_documents_df(spark, texts, doc_ids)),
        encoder,
        64,
    )
    packed_df = packing.pack_sequences(with_conflicting_columns(pieces_df), 64)

    expected, actual = Counter(), Counter()
    for doc_id, ids in zip(
        doc_ids, (encode_text(VOCABULARY, text, 0) for text in texts), strict=True
    ):
        expected.update(
            (doc_id, start // 64, *ids[start : start + 64])
            for start in range(0, len(ids), 64)
        )
    for token_bytes, parts in rows(
        packing.assemble_sequences(packed_df), "ids", "pieces"
    ):
        ids = np.frombuffer(token_bytes, "<u4").tolist()
        actual.update(
            (
                part["doc_id"],
                part["piece"],
                *ids[part["offset"] : part["offset"] + part["length"]],
            )
            for part in parts
        )
    assert actual == expected
    assert validate_and_count_sequences(packed_df, 64) <= best_fit_decreasing(
        (len(piece) - 2 for piece in expected.elements()), 64
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    pieces_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "0 AS piece", "IF(id % 3 = 0, 7, id % 50 + 1) AS length"
    )
    packed_df = packing.pack_sequences(pieces_df, 50)
    assert rows(packed_df) == rows(packing.pack_sequences(pieces_df.repartition(3), 50))
    assert validate_and_count_sequences(packed_df, 50) <= best_fit_decreasing(
        (length for (length,) in rows(pieces_df, "length")), 50
    )


def test_invalid_lengths_are_unassigned_and_empty_input_returns_no_rows(spark):
    records = [
        {"doc_id": doc_id, "length": length}
        for doc_id, length in enumerate([None, 0, 9, 8])
    ]
    pieces_df = create_df(spark, records, "doc_id BIGINT, piece INT, length BIGINT")
    assert [row[3:] for row in rows(packing.pack_sequences(pieces_df, 8))] == [
        *[(None, None)] * 3,
        (0, 0),
    ]
    assert rows(queries.packing_layout(create_documents_df(spark, []))) == []


def test_query_matches_reference_on_sample_data(spark):
    expected = []
    for doc_id, text in sample_texts().items():
        ids = np.array(encode_text(VOCABULARY, text, 0), "<u4")
        parts = np.split(ids, range(2048, len(ids), 2048))
        expected += [
            (doc_id, index, index * 2048, len(part), zlib.crc32(part))
            for index, part in enumerate(parts)
        ]
    packed_df = queries.packed_pieces(spark, SAMPLE_DIR)
    assert [row[:5] for row in rows(packed_df)] == expected
    assert validate_and_count_sequences(packed_df, 2048) <= best_fit_decreasing(
        (piece[3] for piece in expected), 2048
    )
