"""Z-score standardization, sequential Ward clustering and cluster metrics on dense matrices."""

import numpy as np


def scaler(train_rows):
    """Return a function that standardizes rows using the column means and standard deviations of ``train_rows``."""
    if not len(train_rows):
        return np.zeros_like
    has_variance = np.ptp(train_rows, axis=0) > 0
    mean = train_rows.mean(axis=0)
    std = np.where(has_variance, train_rows.std(axis=0), 1)
    return lambda rows: (rows - mean) / std * has_variance


def distances(rows):
    """Return the pairwise Euclidean distance matrix, with exactly 0 between identical rows."""
    squared_norms = (rows * rows).sum(axis=1)
    scale = squared_norms[:, None] + squared_norms
    squared_distances = scale - 2 * (rows @ rows.T)
    return np.sqrt(np.where(squared_distances > 1e-12 * scale, squared_distances, 0))


def ward(distance_matrix, max_height=np.inf):
    """Return Ward merges as ``(left_index, right_index, height, n)``, always merging the lowest-cost pair first."""
    costs = distance_matrix**2
    sizes = np.ones(len(distance_matrix))
    merges = []
    np.fill_diagonal(costs, np.inf)
    for _ in range(len(distance_matrix) - 1):
        row_min = costs.min(axis=1)
        tie_threshold = row_min.min() * (1 + 1e-12)
        a = np.argmax(row_min <= tie_threshold)
        b = np.argmax(costs[a] <= tie_threshold)
        if np.sqrt(costs[a, b]) >= max_height:
            break
        merges.append((a, b, np.sqrt(costs[a, b]), int(sizes[a] + sizes[b])))
        weighted_costs = (
            (sizes[a] + sizes) * costs[a]
            + (sizes[b] + sizes) * costs[b]
            - sizes * costs[a, b]
        )
        costs[a] = costs[:, a] = weighted_costs / (sizes[a] + sizes[b] + sizes)
        costs[b] = costs[:, b] = np.inf
        sizes[a] += sizes[b]
    return merges


def labels(n_points, merges):
    """Return each point's cluster label after ``merges``, numbering clusters in order of their first member."""
    roots = np.arange(n_points)
    for a, b, *_ in merges:
        roots[roots == b] = a
    return np.unique(roots, return_inverse=True)[1]


def distances_to_mean(rows):
    """Return each row's Euclidean distance to the centroid of ``rows``."""
    return np.linalg.norm(rows - rows.mean(axis=0), axis=1) * np.ptp(rows, axis=0).any()


def extents(rows):
    """Return ``(n, radius, diameter, density_r, density_d)`` for one cluster."""
    radius = distances_to_mean(rows).max()
    diameter = distances(rows).max()
    return (
        len(rows),
        radius,
        diameter,
        *(len(rows) / extent**2 if extent else np.inf for extent in (radius, diameter)),
    )


def explained_sum_of_squares(rows, clusters):
    """Return the size-weighted sum of squared centroid norms; higher values mean tighter clusters."""
    return sum(
        (clusters == c).sum() * np.square(rows[clusters == c].mean(axis=0)).sum()
        for c in set(clusters)
    )


def ranked_counts(counts):
    """Return ``(cluster, label, n, rank)`` from ``(cluster, label)`` counts, ranked by frequency in each cluster."""
    rows = []
    for (cluster, label), n in sorted(
        counts.items(), key=lambda item: (item[0][0], -item[1], item[0][1])
    ):
        rows.append(
            (
                cluster,
                label,
                n,
                rows[-1][3] + 1 if rows and rows[-1][0] == cluster else 1,
            )
        )
    return rows
