"""Reference music jobs using a dense feature matrix. Methods named after a job return its expected rows."""

from collections import Counter
from functools import cached_property

import numpy as np

from tests.brute_force import geometry
from tests.brute_force.files import Files


class Music(Files):
    @cached_property
    def tracks(self):
        names = ("artist", "split", "subset", "genre", "title")
        return {
            row[0]: dict(zip(names, (*row[4:7], row[9], row[12]), strict=True))
            for row in self.rows("tracks")
        }

    def column(self, name):
        return np.array(
            [self.tracks.get(track, {}).get(name) for track in self.ids], dtype=object
        )

    @cached_property
    def ids(self):
        return self.usable[0]

    @cached_property
    def z(self):
        return geometry.scaler(self.usable[1])(self.usable[1])

    @cached_property
    def is_small(self):
        return self.column("subset") == "small"

    @cached_property
    def small(self):
        raw = self.usable[1][self.is_small]
        return geometry.scaler(raw)(raw)

    @cached_property
    def merges(self):
        return geometry.ward(geometry.distances(self.small))

    def cut(self, k):
        return geometry.labels(
            len(self.small), self.merges[: max(len(self.small) - k, 0)]
        )

    def cuts(self):
        return [(k, self.cut(k)) for k in range(8, min(16, len(self.small)) + 1)]

    @cached_property
    def seeds(self):
        clusters = self.cut(8)
        return [self.small[clusters == c].mean(axis=0) for c in np.unique(clusters)]

    @cached_property
    def genre_seeds(self):
        genres = self.column("genre")
        return {
            genre: self.z[genres == genre].mean(axis=0)
            for genre in sorted(set(genres) - {None})
        }

    @cached_property
    def cov(self):
        return np.cov(self.z.T) if len(self.z) > 1 else None

    @cached_property
    def inverse(self):
        is_invertible = self.cov is not None and np.linalg.matrix_rank(self.cov) == len(
            self.features
        )
        return np.linalg.inv(self.cov) if is_invertible else None

    def scaled_distances(self, z, seeds, diagonal=False):
        if diagonal:
            divisors = (
                np.where(self.z.any(axis=0), self.z.var(axis=0, ddof=1), np.inf)
                if len(self.z) > 1
                else np.inf
            )
        else:
            divisors = 1 if self.inverse is None else self.inverse.diagonal()
        distances_by_seed = [
            np.sqrt(((z - seed) ** 2 / divisors).sum(axis=1)) for seed in seeds
        ]
        return np.array(distances_by_seed).reshape(len(seeds), len(z)).T

    def place(self, z, seeds, diagonal=False):
        """Return ``(nearest_seed, distance, spread, cluster)`` for each row; ``cluster`` is None for outliers."""
        assignments = []
        for row, seed_distances in zip(
            z, self.scaled_distances(z, seeds, diagonal), strict=True
        ):
            nearest, distance = (
                (seed_distances.argmin(), seed_distances.min())
                if len(seeds)
                else (None, None)
            )
            assignments.append(
                (
                    nearest,
                    distance,
                    row.std(),
                    nearest if len(seeds) and distance < 30 * row.std() else None,
                )
            )
        return assignments

    def members(self, seeds):
        clusters = np.array([row[3] for row in self.place(self.z, seeds)], dtype=object)
        return clusters, [self.z[clusters == c] for c in range(len(seeds))]

    def delivered(self):
        records = self.load_feature_files()
        raw = np.array([vector for _, _, vector in records]).reshape(
            len(records), len(self.features)
        )
        return [record[:2] for record in records], geometry.scaler(self.usable[1])(raw)

    def track_cluster_sweep(self):
        return [
            (k, c, *geometry.extents(self.small[clusters == c]))
            for k, clusters in self.cuts()
            for c in range(k)
        ]

    def sweep_centroids(self):
        for k, clusters in self.cuts():
            for c in range(k):
                for feature, value in zip(
                    self.features, self.small[clusters == c].mean(axis=0), strict=True
                ):
                    yield k, c, feature, (clusters == c).sum(), value

    def sweep_density_points(self):
        for (
            k,
            cluster,
            _,
            radius,
            diameter,
            density_r,
            density_d,
        ) in self.track_cluster_sweep():
            if radius:
                yield k, cluster, "radius", radius, density_r
                yield k, cluster, "diameter", diameter, density_d

    def sweep_mean_density(self):
        sweep = self.track_cluster_sweep()
        for k, _ in self.cuts():
            finite_densities = [row[5:] for row in sweep if row[0] == k and row[3]]
            yield k, len(finite_densities), *(
                np.mean(finite_densities, axis=0) if finite_densities else (None, None)
            )

    def sweep_silhouette(self):
        distance_matrix = geometry.distances(self.small)
        for k, clusters in self.cuts():
            for c in range(k):
                in_cluster, scores = clusters == c, []
                for row in distance_matrix[in_cluster]:
                    a = row[in_cluster].sum() / max(in_cluster.sum() - 1, 1)
                    b = min(
                        row[clusters == other].mean()
                        for other in range(k)
                        if other != c
                    )
                    scores.append(
                        (b - a) / max(a, b)
                        if in_cluster.sum() > 1 and max(a, b)
                        else 0.0
                    )
                yield k, c, in_cluster.sum(), np.mean(scores)

    def sweep_genre_agreement(self):
        def entropy(items):
            return -sum(
                n / len(items) * np.log(n / len(items)) for n in Counter(items).values()
            )

        for k, clusters in self.cuts():
            genres = self.column("genre")[self.is_small]
            pairs = [
                pair
                for pair in zip(clusters, genres, strict=True)
                if pair[1] is not None
            ]
            top_genre_count = sum(
                n
                for _, _, n, rank in geometry.ranked_counts(Counter(pairs))
                if rank == 1
            )
            entropy_sum = entropy([cluster for cluster, _ in pairs]) + entropy(
                [genre for _, genre in pairs]
            )
            purity = top_genre_count / len(pairs) if pairs else None
            yield k, len(pairs), purity, (
                2 - 2 * entropy(pairs) / entropy_sum if entropy_sum else None
            )

    def ward_merge_tree(self):
        ids = self.ids[self.is_small]
        return [
            (step, ids[a], ids[b], height, n)
            for step, (a, b, height, n) in enumerate(self.merges, start=1)
        ]

    def ward_labels_by_k(self):
        for k, clusters in self.cuts():
            for c in range(k):
                ids = self.ids[self.is_small][clusters == c]
                rows = self.small[clusters == c]
                for track, distance in zip(
                    ids, geometry.distances_to_mean(rows), strict=True
                ):
                    yield k, track, c, distance

    def ward_height_cut(self, heights=(50, 100, 200)):
        for height in heights:
            clusters = geometry.labels(
                len(self.small), [merge for merge in self.merges if merge[2] < height]
            )
            for track, c in zip(self.ids[self.is_small], clusters, strict=True):
                yield height, track, c, (clusters == c).sum()

    def cluster_feature_signature(self):
        family_by_feature = {
            feature: family for feature, _, family, *_ in self.rows("feature_columns")
        }
        for c, seed in enumerate(self.seeds):
            for family in set(family_by_feature.values()):
                indices = [
                    index
                    for index, feature in enumerate(self.features)
                    if family_by_feature[feature] == family
                ]
                top_index = indices[np.abs(seed[indices]).round(9).argmax()]
                yield c, family, np.sqrt(np.mean(seed[indices] ** 2)), self.features[
                    top_index
                ], seed[top_index]

    def catalog_assignment(self):
        return [
            (track, *assignment)
            for track, assignment in zip(
                self.ids, self.place(self.z, self.seeds), strict=True
            )
        ]

    def catalog_centroids(self):
        for c, members in enumerate(self.members(self.seeds)[1]):
            for index, feature in enumerate(self.features):
                yield c, feature, self.seeds[c][index], len(members), (
                    members[:, index].mean() if len(members) else None
                )

    def cluster_genre_profile(self):
        pairs = zip(self.members(self.seeds)[0], self.column("genre"), strict=True)
        return geometry.ranked_counts(
            Counter(pair for pair in pairs if None not in pair)
        )

    def diagonal_assignment(self):
        assignments = self.place(self.z, self.seeds, diagonal=True)
        return [
            (track, row[3], row[1])
            for track, row in zip(self.ids, assignments, strict=True)
        ]

    def gate_threshold_sweep(self):
        assignments = self.place(self.z, self.seeds)
        for threshold in (10, 15, 20, 25, 30, 40, 50):
            for c in range(len(self.seeds)):
                is_accepted = [
                    distance < threshold * spread
                    for nearest, distance, spread, _ in assignments
                    if nearest == c
                ]
                yield threshold, c, sum(is_accepted), len(is_accepted) - sum(
                    is_accepted
                )

    def assign_delivered_tracks(self):
        keys, z = self.delivered()
        return [
            (*key, row[3], row[1])
            for key, row in zip(keys, self.place(z, self.seeds), strict=True)
        ]

    def cluster_member_export(self):
        for track, *_, cluster in self.catalog_assignment():
            if cluster is not None and track in self.tracks:
                yield track, cluster, *(
                    self.tracks[track][name] for name in ("title", "artist", "genre")
                )

    def cluster_exemplars(self):
        by_distance = sorted(
            self.catalog_assignment(), key=lambda row: (round(row[2] or 0, 9), row[0])
        )
        for c in range(len(self.seeds)):
            for rank, (track, _, distance, *_) in enumerate(
                [row for row in by_distance if row[4] == c][:10], start=1
            ):
                yield c, rank, track, distance, self.tracks.get(track, {}).get("genre")

    def fill_genres_from_clusters(self):
        profile = self.cluster_genre_profile()
        for track, *_, cluster in self.catalog_assignment():
            if track in self.tracks and self.tracks[track]["genre"] is None:
                genre_counts = [
                    (genre, n) for c, genre, n, _ in profile if c == cluster
                ]
                top_genre = (
                    (
                        genre_counts[0][0],
                        genre_counts[0][1] / sum(n for _, n in genre_counts),
                    )
                    if genre_counts
                    else (None, None)
                )
                yield track, cluster, *top_genre

    def refine_centroids(self):
        seeds, history = self.seeds, []
        while len(history) < 20 and not (
            len(history) > 1 and np.array_equal(*history[-2:])
        ):
            clusters, members = self.members(seeds)
            history.append(clusters)
            seeds = [
                rows.mean(axis=0) if len(rows) else seed
                for rows, seed in zip(members, seeds, strict=True)
            ]
        return [
            (*row, len(history))
            for row in zip(self.ids, history[0], history[-1], strict=True)
        ]

    def catalog_cluster_extents(self):
        return [
            (c, *geometry.extents(rows))
            for c, rows in enumerate(self.members(self.seeds)[1])
            if len(rows)
        ]

    def seed_assignment_agreement(self):
        ward_labels = self.cut(8)
        assigned_labels = self.members(self.seeds)[0][self.is_small]
        for (ward_cluster, cluster), n in Counter(
            zip(ward_labels, assigned_labels, strict=True)
        ).items():
            yield ward_cluster, cluster, n, n / (ward_labels == ward_cluster).sum()

    def outlier_explanations(self):
        divisors = 1 if self.inverse is None else self.inverse.diagonal()
        for z, (track, nearest, distance, spread, cluster) in zip(
            self.z, self.catalog_assignment(), strict=True
        ):
            if cluster is None and nearest is not None:
                terms = (z - self.seeds[nearest]) ** 2 / divisors
                top_index = terms.argmax()
                yield track, nearest, distance, 30 * spread, self.features[
                    top_index
                ], z[top_index], terms[top_index] / terms.sum()

    def feature_covariance(self):
        for i, a in enumerate(self.features):
            for j, b in enumerate(self.features):
                yield a, b, *(
                    None if matrix is None else matrix[i, j]
                    for matrix in (self.cov, self.inverse)
                )

    def genre_extents(self):
        genres = self.column("genre")
        return [
            (genre, *geometry.extents(self.z[genres == genre]))
            for genre in self.genre_seeds
        ]

    def genre_seed_distances(self):
        genres = list(self.genre_seeds)
        seeds = list(self.genre_seeds.values())
        distance_matrices = (
            self.scaled_distances(self.z, seeds, diagonal) for diagonal in (False, True)
        )
        for track, scaled, diagonal in zip(self.ids, *distance_matrices, strict=True):
            for rank, index in enumerate(
                scaled.round(10).argsort(kind="stable"), start=1
            ):
                yield track, genres[index], scaled[index], diagonal[index], rank

    def learned_feature_components(self):
        if self.z.any():
            variances = np.linalg.eigvalsh(self.cov)[::-1]
            for index, variance in enumerate(variances[:20]):
                yield index + 1, variance, variance / variances.sum(), variances[
                    : index + 1
                ].sum() / variances.sum()

    def stream_track_assignment(self):
        genres, (keys, z), latest = list(self.genre_seeds), self.delivered(), {}
        assignments = self.place(z, list(self.genre_seeds.values()))
        for (file_id, track), (nearest, distance, _, cluster) in zip(
            keys, assignments, strict=True
        ):
            latest[track] = (
                track,
                file_id,
                None if nearest is None else genres[nearest],
                distance,
                cluster is not None,
            )
        return latest.values()

    def stream_cluster_summaries(self):
        for genre, rows in zip(
            self.genre_seeds,
            self.members(list(self.genre_seeds.values()))[1],
            strict=True,
        ):
            for feature, column in zip(self.features, rows.T, strict=True):
                if len(rows):
                    yield genre, feature, len(rows), column.sum(), (
                        column**2
                    ).sum(), column.mean()
