"""Cluster near-duplicate vectors using LSH with collision counting on 1-D projections (after Huang et al., 2015).

Unit vectors are projected onto random directions, and each projection is sorted. Two vectors *collide* in a
projection if one lies within a window centred on the other. Pairs with enough collisions are verified by cosine
similarity. The minimum collision count is calibrated so that pairs exactly at the threshold meet the target recall.

A window holds a fixed fraction of all vectors, so counting over whole projections would take quadratic time.
Vectors are therefore first partitioned into *cells* by cross-polytope hashing on a separate set of directions.
Cells get finer as the table grows, and the recall determines the number of independent hash tables (*layouts*).
Layouts are searched in rounds, each releasing its shuffle files before the next, which keeps disk usage bounded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, partial, reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import alias_exprs, add_unique_ids, union_all
from tallyhouse.llm.cliques import CliqueCentres
from tallyhouse.llm.components import EDGE_SCHEMA, assign_component_ids, contract_edges
from tallyhouse.llm.runtime import make_batch_udf, map_batches, stage_and_release
from tallyhouse.llm.tiles import partition_into_tiles, rebatch_by_tile
from tallyhouse.operators.skew import join_parent
from tallyhouse.scratch import StagedData, stage

_LAYOUTS_PER_SHUFFLE = 4
_MAX_QUERIES_IN_MEMORY = 128
_BITS_PER_CHOICE = 8
_CALIBRATION_PAIRS = 1 << 16
_SAMPLE_ROWS = 2048
_MIN_SAMPLED_MEMBERS = 8
# Window half-width, in standard deviations of the projected distance between two vectors at the threshold.
_WINDOW = 1.5


@dataclass(frozen=True)
class SearchPlan:
    min_cosine: float
    projections: int
    half_window: float
    min_collisions: int
    choices: tuple[int, ...]
    """Number of directions used by each of the cross-polytope hashes that are concatenated into a cell id."""
    layouts: int
    seed: int

    @classmethod
    def calibrate(
        cls,
        num_vectors: int,
        min_cosine: float,
        recall: float,
        projections: int,
        cell_rows: int,
        seed: int = 0,
    ) -> SearchPlan:
        """Build a plan that meets ``recall`` for pairs at exactly ``min_cosine``.

        Collision counting gets at most half of the false-negative budget, and cell partitioning gets the rest.
        """
        if not (0 < min_cosine < 1 and 0 < recall < 1):
            raise ValueError("the cosine and the recall must lie between 0 and 1")
        collision_prob = math.erf(_WINDOW / math.sqrt(2))
        collision_pmf = reduce(
            np.convolve, [[1 - collision_prob, collision_prob]] * projections
        )
        min_collisions = int(
            np.searchsorted(np.cumsum(collision_pmf), (1 - recall) / 2)
        )
        bits = math.ceil(math.log2(max(num_vectors / cell_rows, 1)))
        choices = tuple(
            1 << min(remaining, _BITS_PER_CHOICE) - 1
            for remaining in range(bits, 0, -_BITS_PER_CHOICE)
        )
        same_cell_prob = math.prod(
            _estimate_collision_probability(directions, min_cosine)
            for directions in choices
        )
        cell_miss_budget = 1 - recall - collision_pmf[:min_collisions].sum()
        layouts = (
            math.ceil(math.log(cell_miss_budget) / math.log1p(-same_cell_prob))
            if choices
            else 1
        )
        half_window = _WINDOW * math.sqrt(2 - 2 * min_cosine)
        return cls(
            min_cosine, projections, half_window, min_collisions, choices, layouts, seed
        )

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the random projections of unit vectors, indexed by ``[projection, vector]``."""
        return (
            self._directions(unit_vectors.shape[1])[: self.projections] @ unit_vectors.T
        )

    def cells(self, vectors: np.ndarray, layouts: range) -> np.ndarray:
        """Return cell ids, indexed by ``[layout, vector]``."""
        by_layout = np.split(
            self._directions(vectors.shape[1])[self.projections :], self.layouts
        )
        cells = np.zeros((len(layouts), len(vectors)), np.int64)
        for cell, layout in zip(cells, layouts, strict=True):
            for start, end in pairwise(accumulate(self.choices, initial=0)):
                cell[:] = cell << _BITS_PER_CHOICE | _cross_polytope_hash(
                    vectors @ by_layout[layout][start:end].T
                )
        return cells

    def _directions(self, dimensions: int) -> np.ndarray:
        return _sample_gaussian_matrix(
            self.seed, self.projections + self.layouts * sum(self.choices), dimensions
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.998,
    projections: int = 32,
    cell_rows: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Cluster rows of ``vec_id`` and ``embedding`` into groups of near duplicates.

    Returns one row per input row, with ``vec_id``, ``n_links`` (number of direct links), ``component_id`` (smallest
    id in the connected component) and ``kept`` (whether the row has that id).

    Two rows are linked only if their cosine similarity, in double precision, is at least ``min_cosine``. A pair at
    the threshold is found with probability ``recall``, and more similar pairs with higher probability.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, and neither are
    vectors of different dimensions. Identical vectors are searched once, but every occurrence is counted, even
    with duplicate ids. A null id is never the smallest, and is kept only if its component has no non-null id. Extra
    columns are ignored. A dense cluster that is larger than a cell and is detected in a sample of 2,048 vectors is
    counted as a clique (:mod:`~tallyhouse.llm.cliques`); other clusters are compared pairwise across tiles.
    """
    is_valid = "exists(embedding, x -> x != 0) AND forall(embedding, x -> abs(x) < double('inf'))"
    hashed_df = embeddings.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id",
        "embedding",
        f"IF({is_valid}, unhex(sha2(CAST(embedding AS STRING), 256)), X'') AS digest",
    )
    agg_exprs = alias_exprs(
        smallest_id="min(vec_id)", copies="count(*)", embedding="first(embedding)"
    )
    distinct = stage_and_release(
        add_unique_ids(
            hashed_df.filter(is_valid).groupBy("digest").agg(*agg_exprs), "node"
        )
    )
    plan = SearchPlan.calibrate(
        distinct.row_count, min_cosine, recall, projections, cell_rows, seed
    )
    distinct, results = _assign_cliques(distinct, min_cosine, cell_rows)
    for start in range(0, plan.layouts, _LAYOUTS_PER_SHUFFLE):
        layouts = range(plan.layouts)[start : start + _LAYOUTS_PER_SHUFFLE]
        results.append(
            stage_and_release(_search(distinct, plan, layouts, 2 * cell_rows))
        )
    edges = StagedData(
        union_all(result.rows for result in results),
        sum(result.row_count for result in results),
        {},
    )
    degrees_df = edges.rows.groupBy("node").agg(
        *alias_exprs(neighbours="sum(neighbours)")
    )
    components_df = assign_component_ids(distinct.rows.drop("embedding"), edges).join(
        degrees_df, "node", "left"
    )
    return (
        join_parent(hashed_df.drop("embedding"), components_df, "digest")
        .select(
            "vec_id",
            *alias_exprs(
                n_links="coalesce(copies - 1, 0) + coalesce(neighbours, 0)",
                component_id="coalesce(component_id, vec_id)",
            ),
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _assign_cliques(
    distinct: StagedData, min_cosine: float, cell_rows: int
) -> tuple[StagedData, list[StagedData]]:
    """Return the vectors with a ``clique`` column, and any intra-clique edges in the :func:`_search` output schema."""
    df, count = distinct.rows, distinct.row_count
    sample_df = (
        df.filter(f"pmod(xxhash64(digest), {count + 1}) < {_SAMPLE_ROWS}")
        .orderBy("digest")
        .limit(_SAMPLE_ROWS)
    )
    sample = sample_df.toArrow()["embedding"].combine_chunks()
    min_members = max(_MIN_SAMPLED_MEMBERS, cell_rows * len(sample) / max(count, 1))
    centres = CliqueCentres.among(
        [_l2_normalize(vectors) for _, vectors in _group_by_dimension(sample)],
        min_cosine,
        min_members,
    )
    if not centres.vectors:
        return replace(distinct, rows=df.selectExpr("*", "-1 AS clique")), []

    clique_udf = make_batch_udf(
        df.sparkSession, partial(_compute_clique_ids, centres), "int"
    )
    distinct = stage(df.withColumn("clique", clique_udf("embedding")))
    members_df = distinct.rows.filter("clique >= 0")
    totals_df = members_df.groupBy("clique").agg(
        *alias_exprs(parent="min(node)", total="sum(copies)")
    )
    edges_df = join_parent(members_df, totals_df, "clique", "inner").selectExpr(
        "node", "parent", "total - copies AS neighbours"
    )
    return distinct, [stage(edges_df)]


def _search(
    distinct: StagedData, plan: SearchPlan, layouts: range, slice_rows: int
) -> DataFrame:
    """Return spanning edges for the pairs found in ``layouts``, plus self-loops with each node's ``neighbours``."""
    cells_udf = make_batch_udf(
        distinct.rows.sparkSession,
        partial(_compute_cells, plan, layouts),
        "array<long>",
    )
    bucketed_df = (
        distinct.rows.select("node", "copies", "clique", "embedding")
        .select("*", F.posexplode(cells_udf("embedding")).alias("number", "cell"))
        .select(
            "*",
            *alias_exprs(
                layout=f"number + {layouts.start}",
                bucket="xxhash64(number, cell, size(embedding))",
            ),
        )
        .drop("number", "cell")
    )
    tiles_df = partition_into_tiles(
        bucketed_df, distinct.row_count * len(layouts), slice_rows, "clique"
    )
    return map_batches(
        tiles_df, partial(_search_tiles, plan), f"{EDGE_SCHEMA}, neighbours long"
    )


def _compute_cells(
    plan: SearchPlan, layouts: range, embeddings: pa.Array
) -> list[np.ndarray]:
    cells = np.empty((len(embeddings), len(layouts)), np.int64)
    for mask, vectors in _group_by_dimension(embeddings):
        cells[mask] = plan.cells(vectors, layouts).T
    return list(cells)


def _compute_clique_ids(centres: CliqueCentres, embeddings: pa.Array) -> np.ndarray:
    cliques = np.empty(len(embeddings), np.int32)
    for mask, vectors in _group_by_dimension(embeddings):
        cliques[mask] = centres.cliques_of(_l2_normalize(vectors))
    return cliques


def _search_tiles(
    plan: SearchPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch, offsets in rebatch_by_tile(batches):
        # Bucket hashes can collide, so a tile may mix cells from different layouts or vector dimensions.
        group_keys = (
            batch["layout"].to_numpy().astype(np.int64) << 32
            | batch["embedding"].value_lengths().to_numpy()
        )
        for start, end in pairwise(offsets):
            for key in np.unique(group_keys[start:end]):
                yield from _search_tile(
                    plan,
                    batch.take(start + np.flatnonzero(group_keys[start:end] == key)),
                )


def _search_tile(plan: SearchPlan, tile: pa.RecordBatch) -> Iterator[tuple]:
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    neighbour_counts = np.zeros(len(nodes), np.int64)

    def iter_and_count_pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for left, right in _find_similar_pairs(plan, tile):
            np.add.at(neighbour_counts, left, copies[right])
            np.add.at(neighbour_counts, right, copies[left])
            yield left, right

    for left, right in contract_edges(iter_and_count_pairs()):
        yield nodes[left], nodes[right], np.zeros(len(left), np.int64)
    linked = np.flatnonzero(neighbour_counts)
    yield nodes[linked], nodes[linked], neighbour_counts[linked]


def _find_similar_pairs(
    plan: SearchPlan, tile: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of similar pairs in a tile, excluding pairs within the same clique.

    To avoid duplicates, a pair is only emitted for the first layout in which it shares a cell.
    """
    vectors = _to_scaled_matrix(tile["embedding"])
    norms = np.linalg.norm(vectors, axis=1)
    ranks, min_ranks, widths = _compute_rank_windows(
        plan.project(_l2_normalize(vectors)), plan.half_window
    )
    prior_layouts = range(tile["layout"][0].as_py())
    prior_cells = np.zeros((len(prior_layouts), len(vectors)), np.int64)
    is_cached = np.zeros(len(vectors), bool)
    slices, low, high = (
        tile[name].to_numpy() for name in ("slice", "low_slice", "high_slice")
    )
    num_queries = int((slices == low).sum())
    cliques = tile["clique"].to_numpy()
    for start in range(0, num_queries, _MAX_QUERIES_IN_MEMORY):
        end = min(start + _MAX_QUERIES_IN_MEMORY, num_queries)
        right_start = start if low[0] == high[0] else num_queries
        collisions = np.zeros(
            (end - start, len(vectors) - right_start),
            np.min_scalar_type(plan.projections),
        )
        for rank, min_rank, width in zip(
            ranks,
            min_ranks[:, start:end, None],
            widths[:, start:end, None],
            strict=True,
        ):
            # Ranks are unsigned, so a rank below the window wraps around and also fails the comparison.
            collisions += (rank[right_start:] - min_rank < width).view(np.uint8)
        is_match = np.triu(collisions >= plan.min_collisions, start - right_start + 1)
        rows = np.flatnonzero(is_match.any(axis=1))
        columns = np.flatnonzero(is_match.any(axis=0))
        is_match = is_match[np.ix_(rows, columns)]
        left = start + rows
        right = right_start + columns
        is_match &= (cliques[left, None] != cliques[right]) | (cliques[right] < 0)
        is_match &= (
            vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            >= plan.min_cosine
        )
        # Compute cells for prior layouts lazily, since most vectors have no match.
        linked = np.union1d(left[is_match.any(axis=1)], right[is_match.any(axis=0)])
        if len(uncached := linked[~is_cached[linked]]):
            prior_cells[:, uncached], is_cached[uncached] = (
                plan.cells(vectors[uncached], prior_layouts),
                True,
            )
        for cells in prior_cells:
            is_match &= cells[left, None] != cells[right]
        rows, columns = np.nonzero(is_match)
        yield left[rows], right[columns]


def _compute_rank_windows(projected: np.ndarray, half_window: float) -> np.ndarray:
    """Sort each projection and return each vector's rank, along with its window's lowest rank and vector count."""
    windows = np.empty((3, *projected.shape), np.min_scalar_type(projected.shape[1]))
    for values, ranks, min_ranks, widths in zip(projected, *windows, strict=True):
        order = np.argsort(values)
        sorted_values = values[order]
        starts = np.searchsorted(sorted_values, sorted_values - half_window)
        ranks[order], min_ranks[order] = np.arange(len(order)), starts
        widths[order] = (
            np.searchsorted(sorted_values, sorted_values + half_window, "right")
            - starts
        )
    return windows


def _cross_polytope_hash(projected: np.ndarray) -> np.ndarray:
    """Encode the index and sign of each row's largest-magnitude value as a single integer."""
    indices = np.abs(projected).argmax(axis=1)
    return 2 * indices + (projected[np.arange(len(indices)), indices] > 0)


@lru_cache(maxsize=16)
def _estimate_collision_probability(directions: int, cosine: float) -> float:
    """Estimate the :func:`_cross_polytope_hash` collision probability for two vectors with the given cosine.

    Uses a Monte Carlo estimate minus three standard errors. The result does not depend on the vectors themselves:
    their projections onto a Gaussian direction are always normal with correlation ``cosine``.
    """
    samples, noise = np.random.default_rng(0).standard_normal(
        (2, _CALIBRATION_PAIRS, directions), np.float32
    )
    collides = _cross_polytope_hash(samples) == _cross_polytope_hash(
        cosine * samples + math.sqrt(1 - cosine**2) * noise
    )
    return max(collides.mean() - 1.5 / math.sqrt(_CALIBRATION_PAIRS), 0.5 / directions)


def _group_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each distinct vector length, yield a row mask and the :func:`_to_scaled_matrix` of those rows."""
    lengths = embeddings.value_lengths().to_numpy()
    for length in np.unique(lengths):
        yield lengths == length, _to_scaled_matrix(embeddings.filter(lengths == length))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to float64, scaling each exactly by a power of two so squares cannot overflow."""
    vectors = (
        embeddings.flatten()
        .cast(pa.float64(), safe=False)
        .to_numpy()
        .reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


@lru_cache(maxsize=4)
def _sample_gaussian_matrix(seed: int, rows: int, columns: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((rows, columns))
