"""Task-local k-nearest-neighbour search over a bounded subset of points and queries."""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np

QUERIES_PER_VISIT = 1024
PAIRS_PER_MERGE = 50_000
# Large arrays are processed in tiles of this size, which fit in the CPU cache.
TILE_BYTES = 384 << 10
# Distances are compared at this precision so that floating-point error never breaks a tie.
DISTANCE_DECIMALS = 9
NO_POINT_SENTINEL = 2**53
# With at most this many candidates, skip the prefilter and compute distances directly.
FEW_CANDIDATES_THRESHOLD = 8
N_BANDS = 32
# Total grid steps across all axes of a leaf's bounding box. Few distances exceed half of this, so most fit in a byte.
GRID_STEPS = 448
# Minimum number of a node's points sampled to choose a split, and the extra weight given to the gap at the split.
SPLIT_SAMPLE_SIZE = 256
GAP_WEIGHT = 3
# Beyond this magnitude, sums of squares could overflow in single precision.
SINGLE_PRECISION_LIMIT = 1e15


def _compute_similarity(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute ``q.p - p.p / 2`` for each pair. For a fixed query, it decreases as Euclidean distance increases."""
    similarity = queries @ points.T
    similarity -= np.einsum("ij,ij->i", points, points) / 2
    return similarity


def _rounding_error_bound(coordinates: np.ndarray) -> float:
    """Return an upper bound on the relative error of a single-precision sum over a row's coordinates."""
    return (coordinates.shape[1] + 4) * 2.0**-21


def _iter_tiles(n_rows: int, row_bytes: int) -> Iterator[slice]:
    tile_rows = TILE_BYTES // max(row_bytes, 1) + 1
    return (slice(start, start + tile_rows) for start in range(0, n_rows, tile_rows))


def _find_set_bits(bitmap: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the set bits in a bit-packed matrix with ``width`` bits per row."""
    byte_idx = (bitmap != 0).nonzero()[0]
    bit_idx = np.unpackbits(bitmap.take(byte_idx)).view(bool).nonzero()[0]
    flat_idx = byte_idx.take(bit_idx >> 3) << 3 | bit_idx & 7
    row_idx = flat_idx // width
    return row_idx, flat_idx - row_idx * width


def _fast_nonzero(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the same indices as ``np.nonzero``, which is many times slower on a 2D mask."""
    return _find_set_bits(np.packbits(mask), mask.shape[1])


def _fast_row_sum(gaps: np.ndarray) -> np.ndarray:
    """Sum each row with a fast matrix product. Sums of identical rows can differ in their last digits."""
    return gaps @ np.ones(gaps.shape[1], gaps.dtype)


def _compute_pair_distances(
    norm: Callable[[np.ndarray], np.ndarray],
    queries: np.ndarray,
    points: np.ndarray,
    pairs: tuple[np.ndarray, ...],
) -> np.ndarray:
    """Compute the distance for each (query index, point index) pair."""
    query_idx, point_idx = pairs
    distances = np.empty(len(query_idx), queries.dtype)
    for tile in _iter_tiles(len(query_idx), points[0].nbytes):
        distances[tile] = norm(
            queries.take(query_idx[tile], axis=0) - points.take(point_idx[tile], axis=0)
        )
    return distances


def _prefilter_euclidean(
    queries: np.ndarray, points: np.ndarray, reach: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find candidate pairs within ``reach`` using a lower bound on the squared Euclidean distance.

    Coordinates are centred on one of the points, and squared norms are reduced by more than the rounding error.
    """
    queries, points, norm_scale = (
        queries - points[0],
        points - points[0],
        (1 - _rounding_error_bound(points)) / 2,
    )
    augmented_points = np.column_stack(
        [points, -norm_scale * np.einsum("ij,ij->i", points, points)]
    )
    min_similarity = norm_scale * np.einsum("ij,ij->i", queries, queries) - reach**2 / 2
    augmented_queries = np.column_stack([queries, np.ones_like(reach)])
    mask = np.empty((len(queries), len(points)), bool)
    for tile in _iter_tiles(
        len(augmented_queries), len(augmented_points) * augmented_points.itemsize
    ):
        np.greater_equal(
            augmented_queries[tile] @ augmented_points.T,
            min_similarity[tile, None],
            out=mask[tile],
        )
    return _fast_nonzero(mask)


def _prefilter_manhattan(
    queries: np.ndarray, points: np.ndarray, reach: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find candidate pairs using quantized Manhattan distances, padding ``reach`` by the quantization error.

    Only distances inside the points' bounding box are quantized. The distance from a query to the box is the same for
    every point, so it is subtracted from the query's search radius.
    """
    query_coords = queries.T.copy()
    point_coords = points.T.copy()
    low = point_coords.min(axis=1, keepdims=True)
    high = point_coords.max(axis=1, keepdims=True)
    clipped = np.minimum(np.maximum(query_coords, low), high)
    remaining_radius = reach - _fast_row_sum(np.abs(query_coords - clipped).T)
    varying_dims = (low < high).nonzero()[0]
    low, span = low[varying_dims], (high - low)[varying_dims]
    step = max(
        span.sum() / GRID_STEPS, span.max(initial=10.0**-DISTANCE_DECIMALS) / 127
    )
    query_coords, query_error = _quantize((clipped[varying_dims] - low) / step)
    point_coords, point_error = _quantize((point_coords[varying_dims] - low) / step)
    limit = (
        remaining_radius / step
        + query_error
        + (point_error.max() + GRID_STEPS * _rounding_error_bound(points))
    )
    grid_distances = _quantized_manhattan_distances(query_coords, point_coords)
    limit = np.fmax(np.fmin(limit, 255), 0).astype(np.uint8)
    active_idx = (
        np.minimum.reduceat(
            grid_distances.ravel(), np.arange(0, grid_distances.size, len(points))
        )
        <= limit
    ).nonzero()[0]
    query_idx, point_idx = _fast_nonzero(
        grid_distances.take(active_idx, axis=0) <= limit.take(active_idx)[:, None]
    )
    query_idx = active_idx.take(query_idx)
    in_radius = _compute_pair_distances(
        lambda gaps: _fast_row_sum(np.abs(gaps)),
        queries,
        points,
        (query_idx, point_idx),
    ) <= reach.take(query_idx)
    return query_idx[in_radius], point_idx[in_radius]


def _quantize(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Round positions to a grid of up to 127 steps, and return them with each column's L1 quantization error."""
    rounded = np.rint(positions)
    return rounded.astype(np.int8), np.abs(positions - rounded).sum(axis=0)


def _quantized_manhattan_distances(
    query_coords: np.ndarray, point_coords: np.ndarray
) -> np.ndarray:
    """Compute pairwise Manhattan distances between quantized column vectors, modulo 256, which can only lower them.

    A lookup table stores the distance from every grid level of every dimension to all points, so each query sums one
    row of bytes per dimension. Query coordinates must lie within the range of the point coordinates.
    """
    n_levels = point_coords.max(axis=1).astype(int) + 1
    dim_offsets = n_levels.cumsum() - n_levels
    lookup = point_coords.repeat(n_levels, axis=0)
    lookup -= (np.arange(len(lookup)) - dim_offsets.repeat(n_levels)).astype(np.int8)[
        :, None
    ]
    lookup = np.abs(lookup, out=lookup).view(np.uint8)
    lookup_idx = query_coords + dim_offsets[:, None]
    distances = np.empty((query_coords.shape[1], point_coords.shape[1]), np.uint8)
    for tile in _iter_tiles(len(distances), point_coords.size):
        np.add.reduce(
            lookup.take(lookup_idx[:, tile], axis=0, mode="clip"),
            axis=0,
            out=distances[tile],
        )
    return distances


def _prefilter_chebyshev(
    queries: np.ndarray, points: np.ndarray, reach: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find candidate pairs within Chebyshev distance ``reach`` using a range-encoded bitmap index.

    Each dimension is binned into bands, each with a bitmap of the points below it. Binning preserves order, so there
    are no false negatives.
    """
    queries, points = queries.T, points.T.copy()
    low, span = points.min(axis=1, keepdims=True), np.ptp(points, axis=1, keepdims=True)
    varying_dims = np.flatnonzero(span > 10.0**-DISTANCE_DECIMALS)
    low, scale, queries = (
        low[varying_dims],
        N_BANDS / span[varying_dims],
        queries[varying_dims],
    )

    def to_band(values: np.ndarray) -> np.ndarray:
        return np.clip((values - low) * scale, 0, N_BANDS - 1).astype(np.uint8)

    n_words = -(-points.shape[1] // 64)
    bands = np.full((len(varying_dims), 1, 64 * n_words), N_BANDS, np.uint8)
    bands[:, 0, : points.shape[1]] = to_band(points[varying_dims])
    band_bitmaps = (
        np.packbits(bands < np.arange(N_BANDS + 1, dtype=np.uint8)[:, None])
        .view(np.uint64)
        .reshape(-1, n_words)
    )
    dim_offsets = np.arange(len(varying_dims))[:, None] * (N_BANDS + 1)
    upper = dim_offsets + 1 + to_band(queries + reach)
    lower = dim_offsets + to_band(queries - reach)
    candidate_bitmap = np.empty((len(reach), n_words), np.uint64)
    for tile in _iter_tiles(len(candidate_bitmap), 16 * n_words * len(varying_dims)):
        in_range = band_bitmaps.take(upper[:, tile], axis=0)
        in_range ^= band_bitmaps.take(lower[:, tile], axis=0)
        np.bitwise_and.reduce(in_range, axis=0, out=candidate_bitmap[tile])
    query_idx, point_idx = _find_set_bits(
        candidate_bitmap.view(np.uint8).ravel(), 64 * n_words
    )
    in_bounds = point_idx < points.shape[1]
    return query_idx[in_bounds], point_idx[in_bounds]


class DistanceMetric(NamedTuple):
    """A row-wise ``norm`` and a cheap prefilter, ``screen``, that returns a superset of the pairs within a radius.

    ``bound`` equals the norm up to rounding error for non-negative rows. ``often_ties`` marks metrics where a single
    coordinate determines the distance, so all points that share its value are tied.
    """

    norm: Callable[[np.ndarray], np.ndarray]
    bound: Callable[[np.ndarray], np.ndarray]
    screen: Callable[
        [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
    ]
    often_ties: bool = False

    def to_box(
        self, queries: np.ndarray, query_idx: np.ndarray, box: np.ndarray
    ) -> np.ndarray:
        """Return the minimum distance from each query in ``query_idx`` to a bounding box, in the queries' dtype."""
        distances = np.empty(len(query_idx), queries.dtype)
        tile_rows = TILE_BYTES // box.nbytes + 1
        # Repeat the bounds up front: NumPy is several times faster on same-shape arrays than when broadcasting a row.
        low, high = box.astype(queries.dtype)[:, None].repeat(
            min(tile_rows, len(query_idx)), axis=1
        )
        for start in range(0, len(query_idx), tile_rows):
            query_tile = queries.take(query_idx[start : start + tile_rows], axis=0)
            gaps = np.maximum(query_tile, low[: len(query_tile)])
            gaps -= np.minimum(query_tile, high[: len(query_tile)])
            distances[start : start + tile_rows] = self.bound(gaps)
        return distances


def _euclidean_norm(gaps: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", gaps, gaps))


def _row_max(gaps: np.ndarray) -> np.ndarray:
    return gaps.T.copy().max(axis=0)


METRICS = {
    "euclidean": DistanceMetric(
        _euclidean_norm,
        lambda gaps: np.sqrt(_fast_row_sum(gaps * gaps)),
        _prefilter_euclidean,
    ),
    "manhattan": DistanceMetric(
        lambda gaps: np.einsum("ij->i", np.abs(gaps)),
        _fast_row_sum,
        _prefilter_manhattan,
    ),
    "chebyshev": DistanceMetric(
        lambda gaps: _row_max(np.abs(gaps)),
        _row_max,
        _prefilter_chebyshev,
        often_ties=True,
    ),
}


def pad_radius(radius: np.ndarray) -> np.ndarray:
    """Pad a radius to include every distance that equals it after rounding."""
    return radius * (1 + 10.0**-DISTANCE_DECIMALS) + 10.0 ** (1 - DISTANCE_DECIMALS)


class KdTree(NamedTuple):
    """A k-d tree stored as arrays indexed by node, with the root at index 0.

    Each node splits on an ``axis`` at a ``threshold``. ``lower`` is the index of its left child, and the right child
    comes next. For a leaf, ``lower`` is its own index. ``boxes`` holds each node's minimum and maximum coordinates.
    """

    axis: np.ndarray
    threshold: np.ndarray
    lower: np.ndarray
    boxes: np.ndarray

    def leaves(self) -> np.ndarray:
        return np.flatnonzero(self.lower == np.arange(len(self.lower)))

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that each point falls in."""
        point_idx = np.arange(len(points))
        node = np.zeros(len(points), dtype=int)
        while (self.lower[node] != node).any():
            node = self.lower[node] + (
                points[point_idx, self.axis[node]] > self.threshold[node]
            )
        return node

    def fit_boxes(
        self, leaf_boxes: Mapping[int, tuple[np.ndarray, np.ndarray]]
    ) -> None:
        """Refit the bounding boxes bottom-up from leaf boxes that cover more points than the tree was built on."""
        for node, left_child in reversed(list(enumerate(self.lower))):
            lows, highs = zip(
                *(
                    [leaf_boxes[node]]
                    if left_child == node
                    else self.boxes[left_child : left_child + 2]
                )
            )
            self.boxes[node] = (np.min(lows, axis=0), np.max(highs, axis=0))

    def leaves_near(
        self,
        queries: np.ndarray,
        metric: DistanceMetric,
        reach: Callable[[np.ndarray], np.ndarray],
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield leaves with the indices of the queries within ``reach`` of their box. Radii may shrink between leaves."""
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node, query_idx = stack.pop()
            query_idx = query_idx.compress(
                metric.to_box(queries, query_idx, self.boxes[node]) <= reach(query_idx)
            )
            if self.lower[node] == node:
                yield node, query_idx
            elif len(query_idx):
                stack += [
                    (self.lower[node], query_idx),
                    (self.lower[node] + 1, query_idx),
                ]


def widest_axis(points: np.ndarray, leaf_size: int) -> np.ndarray:
    """Score each dimension by its variance, which favours evenly sized leaves."""
    return points[:: len(points) // leaf_size].var(axis=0)


def clearest_axis(points: np.ndarray, _leaf_size: int) -> np.ndarray:
    """Score each dimension by the separation and balance of a split at its mean.

    Discrete features (counts, flags, calendar fields) leave a gap at the split, so queries on one side are at least
    that far from the other. Splitting a continuous dimension prunes nothing for the many queries near the threshold.
    """
    deviations = points[:: max(len(points) // SPLIT_SAMPLE_SIZE, 1)].T.copy()
    deviations = deviations - deviations.mean(axis=1, keepdims=True)
    is_above = deviations > 0
    abs_deviations = np.abs(deviations)
    fraction_above = is_above.mean(axis=1)
    max_deviation = abs_deviations.max(axis=1, keepdims=True)
    gap = (abs_deviations + max_deviation * is_above).min(axis=1) + (
        abs_deviations + max_deviation * ~is_above
    ).min(axis=1)
    balance = fraction_above * (1 - fraction_above)
    mean_separation = abs_deviations.mean(axis=1) / np.maximum(
        2 * balance, 1 / deviations.shape[1]
    )
    return np.sqrt(balance) * (mean_separation + GAP_WEIGHT * gap)


def build_kd_tree(
    points: np.ndarray,
    leaf_size: int,
    score_axes: Callable[[np.ndarray, int], np.ndarray] = clearest_axis,
) -> tuple[KdTree, list[np.ndarray]]:
    """Build a k-d tree and return it with the point indices of each leaf.

    Nodes split at the mean of the top-scoring dimension until they have at most ``leaf_size`` points or all their
    points are identical.
    """
    indices_by_node, nodes = [np.arange(len(points))], []
    for node, point_idx in enumerate(indices_by_node):
        node_points = points.take(point_idx, axis=0)
        low = node_points.min(axis=0)
        high = node_points.max(axis=0)
        if len(point_idx) > leaf_size and (low < high).any():
            axis = np.where(low < high, score_axes(node_points, leaf_size), -1).argmax()
            threshold = np.clip(
                node_points[:, axis].mean(),
                low[axis],
                np.nextafter(high[axis], -np.inf),
            )
            nodes.append((axis, threshold, len(indices_by_node), (low, high)))
            indices_by_node += [
                point_idx[node_points[:, axis] <= threshold],
                point_idx[node_points[:, axis] > threshold],
            ]
        else:
            nodes.append((0, np.inf, node, (low, high)))
    tree = KdTree(*map(np.array, zip(*nodes)))
    return tree, [indices_by_node[leaf] for leaf in tree.leaves()]


class PointSet(NamedTuple):
    """Points indexed by a k-d tree. ``block`` fetches a leaf's point ranks, in ascending order, and coordinates."""

    tree: KdTree
    block: Callable[[int], tuple[np.ndarray, np.ndarray]]
    k: int
    metric: DistanceMetric

    def nearest(
        self, queries: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each query's k nearest points within its radius as ``(query, rank, distance)`` arrays, nearest first."""
        state = _SearchState(self, queries, radius)
        initial_leaf = np.full(len(queries), -1)
        # Queries with an infinite radius search their own leaf first to get an initial bound.
        unbounded_idx = np.flatnonzero(np.isinf(radius))
        initial_leaf[unbounded_idx] = self.tree.leaf_of(queries[unbounded_idx])
        for leaf in np.unique(initial_leaf[unbounded_idx]):
            state.visit(leaf, np.flatnonzero(initial_leaf == leaf))
        for leaf, active_idx in self.tree.leaves_near(
            state.rough, self.metric, state.reach.take
        ):
            state.visit(leaf, active_idx[initial_leaf[active_idx] != leaf])
        query_idx, neighbour_idx = np.nonzero(state.best.imag < NO_POINT_SENTINEL)
        return (
            query_idx,
            state.best.imag[query_idx, neighbour_idx].astype(int),
            state.best.real[query_idx, neighbour_idx],
        )


class _SearchState:
    """Search state for a batch of queries, with the nearest neighbours found so far in ``best``.

    Boxes and points are prefiltered using the reduced-precision query coordinates in ``rough`` and the search radii in
    ``reach``, which are padded to cover rounding error. Full-precision distances are computed only for pairs that pass.
    """

    def __init__(
        self, points: PointSet, queries: np.ndarray, radius: np.ndarray
    ) -> None:
        self._points = points
        self._queries = queries
        self._sizes = np.abs(queries).sum(axis=1)
        fits_float32 = (
            max(self._sizes.max(initial=0), np.abs(points.tree.boxes[0]).max())
            < SINGLE_PRECISION_LIMIT
        )
        self.rough = queries.astype(np.float32 if fits_float32 else float)
        # Complex numbers sort by real part, then imaginary part: here by distance, then by rank.
        self.best = np.full((len(queries), points.k), complex(0, NO_POINT_SENTINEL))
        self.best.real = radius[:, None]
        self.reach = self._widened(np.arange(len(queries)), radius)

    def visit(self, leaf: int, active_idx: np.ndarray) -> None:
        """Update the nearest neighbours of the queries in ``active_idx`` with a leaf's points."""
        if not len(active_idx):
            return
        (ranks, leaf_points), metric = self._points.block(leaf), self._points.metric
        approx_points = leaf_points.astype(self.rough.dtype)
        for start in range(0, len(active_idx), QUERIES_PER_VISIT):
            batch_idx = active_idx[start : start + QUERIES_PER_VISIT]
            if metric.often_ties:
                n_candidates = self._n_rivals(leaf, batch_idx, ranks)
                if (skip_prefilter := n_candidates <= FEW_CANDIDATES_THRESHOLD).any():
                    query_idx, point_idx = _fast_nonzero(
                        np.arange(FEW_CANDIDATES_THRESHOLD)
                        < n_candidates[skip_prefilter, None]
                    )
                    self._merge(
                        batch_idx[skip_prefilter][query_idx],
                        point_idx,
                        ranks,
                        leaf_points,
                    )
                    batch_idx = batch_idx[~skip_prefilter]
                    n_candidates = n_candidates[~skip_prefilter]
                if not len(batch_idx):
                    continue
            reach = self.reach.take(batch_idx)
            if len(ranks) > self._points.k and np.isinf(reach).any():
                reach = np.minimum(
                    reach,
                    self._widened(
                        batch_idx,
                        self._radius_of_k(self._queries[batch_idx], leaf_points),
                    ),
                )
            query_idx, point_idx = metric.screen(
                self.rough.take(batch_idx, axis=0), approx_points, reach
            )
            if metric.often_ties:
                is_candidate = point_idx < n_candidates.take(query_idx)
                query_idx = query_idx[is_candidate]
                point_idx = point_idx[is_candidate]
            self._merge(batch_idx.take(query_idx), point_idx, ranks, leaf_points)

    def _merge(
        self,
        query_idx: np.ndarray,
        point_idx: np.ndarray,
        ranks: np.ndarray,
        leaf_points: np.ndarray,
    ) -> None:
        """Compute full-precision distances for (query, point) pairs and merge them into each query's top k."""
        for start in range(0, len(query_idx), PAIRS_PER_MERGE):
            batch_query_idx, batch_point_idx = pairs = (
                query_idx[start : start + PAIRS_PER_MERGE],
                point_idx[start : start + PAIRS_PER_MERGE],
            )
            candidates = (
                _compute_pair_distances(
                    self._points.metric.norm, self._queries, leaf_points, pairs
                ).round(DISTANCE_DECIMALS)
                + 1j * ranks[batch_point_idx]
            )
            if (is_better := candidates < self.best[batch_query_idx, -1]).any():
                updated_idx = merge_k_smallest(
                    self.best, batch_query_idx[is_better], candidates[is_better]
                )
                self.reach[updated_idx] = self._widened(
                    updated_idx, self.best[updated_idx, -1].real
                )

    def _n_rivals(
        self, leaf: int, query_idx: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        """Count the leading points of a leaf that could replace each query's k-th neighbour.

        If the leaf's bounding box is as far away as that neighbour, only points with a lower rank can win the tie.
        """
        kth_neighbour = self.best[query_idx, -1]
        box = self._points.tree.boxes[leaf]
        min_distance = self._points.metric.to_box(self._queries, query_idx, box).round(
            DISTANCE_DECIMALS
        )
        return np.where(
            min_distance < kth_neighbour.real,
            len(ranks),
            ranks.searchsorted(kth_neighbour.imag),
        )

    def _widened(self, query_idx: np.ndarray, radius: np.ndarray) -> np.ndarray:
        reach = pad_radius(radius)
        return (
            reach + _rounding_error_bound(self.rough) * (reach + self._sizes[query_idx])
        ).astype(self.rough.dtype)

    def _radius_of_k(self, queries: np.ndarray, leaf_points: np.ndarray) -> np.ndarray:
        """Return a radius per query that contains at least k leaf points, based on its k nearest by Euclidean distance."""
        k = self._points.k
        nearest_idx = np.empty((len(queries), k), int)
        for tile in _iter_tiles(len(queries), len(leaf_points) * leaf_points.itemsize):
            nearest_idx[tile] = _compute_similarity(
                queries[tile], leaf_points
            ).argpartition(-k, axis=1)[:, -k:]
        pairs = np.arange(len(queries)).repeat(k), nearest_idx.ravel()
        return (
            _compute_pair_distances(
                self._points.metric.norm, queries, leaf_points, pairs
            )
            .reshape(-1, k)
            .max(axis=1)
        )


def merge_k_smallest(
    best: np.ndarray, row_idx: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Merge ``candidates`` into ``best`` in place, keeping the k smallest per row, and return the affected row indices.

    ``row_idx`` gives each candidate's row in ``best`` and must be sorted.
    """
    is_first = np.concatenate([[True], row_idx[1:] != row_idx[:-1]])
    group_starts = np.flatnonzero(is_first)
    group_idx = np.cumsum(is_first) - 1
    updated_idx = row_idx[group_starts]
    k = best.shape[1]
    column_idx = np.arange(k, k + len(row_idx)) - group_starts[group_idx]
    merged = np.full((len(updated_idx), column_idx.max() + 1), np.inf, best.dtype)
    merged[:, :k], merged[group_idx, column_idx] = best[updated_idx], candidates
    merged.sort(axis=1, kind="stable")
    best[updated_idx] = merged[:, :k]
    return updated_idx
