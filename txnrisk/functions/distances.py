"""Euclidean distance kernels that run on a block of rows within a single task."""

import numpy as np

# Conservative bounds on the rounding error of a squared distance, relative to the squared norms.
_DOUBLE_ERROR, _SINGLE_ERROR = 1e-13, 2e-5

# Approximate number of distances per tile, sized to fit in the CPU cache.
_TILE, _SMALL_TILE = 2**19, 2**16

_KMEANS_STEPS = 3

# Fraction of features to screen on first, and the fraction of total variance they must exceed.
_WIDEST_SHARE, _MOST_SPREAD = 0.625, 0.8

# Maximum number of point-to-cell-border distances held in memory at once.
_BORDERS_AT_ONCE = 2**23


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product; fast, but subject to rounding."""
    return (
        _squared_norms(points)[:, None] - 2 * points @ others.T + _squared_norms(others)
    )


def border_distances(
    points: np.ndarray, centroids: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the distance from each point to any row in each cell.

    Every row is assigned to the cell of its nearest centroid. A cell therefore lies entirely beyond
    the hyperplane halfway between its centroid and that of the point's own cell.
    """
    squared = squared_distances(points, centroids)
    tolerance = (
        _DOUBLE_ERROR
        * (_squared_norms(points) + _squared_norms(centroids).max())[:, None]
    )
    margin = squared - np.take_along_axis(squared, cells[:, None], axis=1) - tolerance
    centroid_distances = np.sqrt(
        squared_distances(centroids[cells], centroids) + tolerance
    )
    return np.fmax(margin / (2 * centroid_distances), 0.0)


def build_cells(members: np.ndarray, cell_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return approximate k-means centroids and assignments for cells of about ``cell_rows``."""
    centroids = np.unique(members[::cell_rows], axis=0)
    for _ in range(_KMEANS_STEPS):
        cells = _nearest_centres(members, centroids)
        centroids = np.unique(
            [members[cells == cell].mean(axis=0) for cell in set(cells)], axis=0
        )
    return centroids, _nearest_centres(members, centroids)


def search_cells(
    points: np.ndarray,
    radii: np.ndarray,
    members: np.ndarray,
    k: int,
    cell_rows: int,
    reach: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return point indices, member indices and distances for each point's ``k`` nearest members.

    Each point's own cell is searched first, then the cells whose border is within ``reach`` times
    its radius. The radius shrinks as closer members are found. With a reach of 1 the result is
    exact, and ties are broken by the lowest member index.
    """
    centroids, cells = build_cells(members, cell_rows)
    results = []
    for part in _chunk_slices(
        len(points), _BORDERS_AT_ONCE // max(len(centroids), 128)
    ):
        point, *rest = _search_chunk(
            points[part], radii[part], members, centroids, cells, k, reach
        )
        results.append((point + part.start, *rest))
    return tuple(np.concatenate(parts) for parts in zip(*results, strict=True))


def _search_chunk(
    points: np.ndarray,
    radii: np.ndarray,
    members: np.ndarray,
    centroids: np.ndarray,
    cells: np.ndarray,
    k: int,
    reach: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Search one bounded chunk of points for ``search_cells``, deduplicating identical queries."""
    rows = np.ascontiguousarray(np.column_stack([points, radii]))
    row_keys = rows.view(f"V{rows[0].nbytes}").ravel()
    _, unique_idx, inverse = np.unique(row_keys, return_index=True, return_inverse=True)
    points, radii = points[unique_idx], radii[unique_idx]
    assigned = _nearest_centres(points, centroids)
    borders = np.empty((len(centroids), len(points)))
    for part in _chunk_slices(len(points), _SMALL_TILE // len(centroids)):
        borders[:, part] = border_distances(points[part], centroids, assigned[part]).T
    distances = np.full((len(points), k), np.inf)
    neighbours = np.zeros((len(points), k), np.int64)

    origin, scale = _fit_origin_and_scale(points, members)
    screens = []
    for feature_idx in _screening_features(members):
        scaled = (points - origin)[:, feature_idx] / scale
        augmented = np.hstack([scaled, np.ones((len(points), 1))], dtype=np.float32)
        screens.append(
            (
                feature_idx,
                np.ascontiguousarray(augmented),
                _squared_norm_lower_bounds(scaled),
            )
        )

    def prune_queries(
        query_idx: np.ndarray, candidates: np.ndarray, screen: tuple
    ) -> np.ndarray:
        """Drop the many query points for which even the nearest candidate is out of range."""
        feature_idx, augmented, sq_norms = screen
        screening_matrix = _screening_matrix(
            (candidates - origin)[:, feature_idx] / scale
        )
        bounded = np.flatnonzero(np.isfinite(radii[query_idx]))
        min_bounds = np.full(len(query_idx), -np.inf, np.float32)
        for part in _chunk_slices(len(bounded), _TILE // len(candidates)):
            block = augmented.take(query_idx[bounded[part]], axis=0)
            min_bounds[bounded[part]] = (block @ screening_matrix).min(axis=1)
        return query_idx[
            min_bounds
            <= _screening_thresholds(radii[query_idx] / scale, sq_norms[query_idx])
        ]

    def probe_cell(cell: int, query_mask: np.ndarray) -> None:
        query_idx = np.flatnonzero(query_mask)
        member_idx = np.flatnonzero(cells == cell)
        for screen in screens:
            if len(query_idx) and len(member_idx):
                query_idx = prune_queries(query_idx, members[member_idx], screen)
        if not len(query_idx) or not len(member_idx):
            return
        point, member, distance = closest_pairs(
            points[query_idx], radii[query_idx], members[member_idx], k
        )
        matched, row = np.unique(query_idx[point], return_inverse=True)
        col = k + np.arange(len(point)) - np.searchsorted(point, point)
        all_distances = np.hstack(
            [distances[matched], np.full((len(matched), k), np.inf)]
        )
        all_neighbours = np.tile(neighbours[matched], 2)
        all_distances[row, col], all_neighbours[row, col] = distance, member_idx[member]
        top_k = (
            np.arange(len(matched))[:, None],
            np.lexsort((all_neighbours, all_distances))[:, :k],
        )
        distances[matched], neighbours[matched] = (
            all_distances[top_k],
            all_neighbours[top_k],
        )
        radii[matched] = np.minimum(radii[matched], distances[matched, -1])

    for cell in range(len(centroids)):
        probe_cell(cell, assigned == cell)
    for cell in range(len(centroids)):
        probe_cell(
            cell, (assigned != cell) & (borders[cell] <= scale_radii(radii, reach))
        )
    point, rank = np.nonzero(np.isfinite(distances[inverse]))
    return point, neighbours[inverse[point], rank], distances[inverse[point], rank]


def scale_radii(radii: np.ndarray, reach: float) -> np.ndarray:
    """Multiply each radius by ``reach``. Infinite radii stay infinite even if ``reach`` is 0."""
    return np.multiply(reach, radii, out=radii.copy(), where=np.isfinite(radii))


def closest_pairs(
    points: np.ndarray, radii: np.ndarray, members: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return point indices, member indices and distances for each point's ``k`` nearest members.

    Members beyond a point's radius are ignored. A single-precision matrix product selects every
    candidate that could qualify given its rounding error. Candidate distances are then computed
    from element-wise differences, so identical rows tie exactly in whichever task compares them.
    """
    origin, scale = _fit_origin_and_scale(points, members)
    screening_matrix = _screening_matrix((members - origin) / scale)

    results = []
    chunk_size = max(_TILE // len(members), 32)
    for start in range(0, len(points), chunk_size):
        block = points[start : start + chunk_size]
        radius = radii[start : start + chunk_size]
        scaled = (block - origin) / scale
        bounds = (
            np.hstack([scaled, np.ones((len(block), 1))], dtype=np.float32)
            @ screening_matrix
        )
        if len(members) > k and np.isinf(radius).any():
            approx_knn = members[np.argpartition(bounds, k - 1, axis=1)[:, :k]]
            radius = np.minimum(
                radius, _paired_distances(approx_knn, block[:, None]).max(axis=1)
            )
        candidates = np.flatnonzero(
            bounds
            <= _screening_thresholds(
                radius / scale, _squared_norm_lower_bounds(scaled)
            )[:, None]
        )
        point, member = np.divmod(candidates, len(members))

        distance = _paired_distances(members[member], block[point])
        order = np.lexsort((member, distance, point))
        rank = np.arange(len(order)) - np.searchsorted(point, point)
        top_k = order[(rank < k) & (distance[order] <= radius[point])]
        results.append((point[top_k] + start, member[top_k], distance[top_k]))
    return tuple(np.concatenate(parts) for parts in zip(*results, strict=True))


def _screening_features(members: np.ndarray) -> list[np.ndarray]:
    """Return the feature indices for each screening pass.

    The highest-variance features go first if they account for most of the variance, then all
    features. Distance over a subset is a lower bound, so screening never drops a true neighbour.
    """
    var = members[:: len(members) // 1_000 + 1].var(axis=0)
    all_idx = np.arange(len(var))
    top_idx = np.argsort(-var)[: int(_WIDEST_SHARE * len(var))]
    return (
        [top_idx, all_idx]
        if var[top_idx].sum() > _MOST_SPREAD * var.sum()
        else [all_idx]
    )


def _fit_origin_and_scale(
    points: np.ndarray, members: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return an origin centred on the members and a scale that maps coordinates into [-1, 1]."""
    origin = np.median(members[:: len(members) // 100 + 1], axis=0)
    bounds = [
        agg(rows, axis=0) for rows in (points, members) for agg in (np.min, np.max)
    ]
    return origin, np.abs(bounds - origin).max() or 1.0


def _screening_matrix(scaled: np.ndarray) -> np.ndarray:
    """Build the matrix of scaled members to multiply with scaled points that have a 1 appended.

    Each product is a lower bound on the pair's squared distance minus the point's squared norm.
    """
    return np.vstack(
        [-2 * scaled.T, _squared_norm_lower_bounds(scaled)], dtype=np.float32
    )


def _screening_thresholds(radii: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the largest ``_screening_matrix`` product possible for a member within each radius."""
    return (radii**2 * (1 + _SINGLE_ERROR) - lengths).astype(np.float32)


def _nearest_centres(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    parts = _chunk_slices(len(points), _SMALL_TILE // len(centroids))
    return np.hstack(
        [squared_distances(points[part], centroids).argmin(axis=1) for part in parts]
    )


def _chunk_slices(count: int, size: int) -> list[slice]:
    size = max(size, 1)
    return [slice(start, start + size) for start in range(0, count, size)]


def _paired_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute distances between corresponding rows, summing the features strictly in order."""
    return np.sqrt(((points - others) ** 2).cumsum(axis=-1)[..., -1])


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def _squared_norm_lower_bounds(points: np.ndarray) -> np.ndarray:
    """Return squared norms minus the worst-case single-precision rounding and underflow error."""
    return _squared_norms(points) * (1 - _SINGLE_ERROR) - 1e-35
