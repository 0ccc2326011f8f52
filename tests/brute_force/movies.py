"""Reference movie jobs using a dense rating matrix. Methods named after a job return its expected rows."""

import hashlib
import math
from collections import Counter
from functools import cached_property

import numpy as np

from tests.brute_force import geometry
from tests.brute_force.files import Files, latest_ratings


class DenseModel:
    def __init__(self, cells):
        self.movies = {
            movie: index
            for index, movie in enumerate(sorted({movie for _, movie, _ in cells}))
        }
        self.users = {
            user: index
            for index, user in enumerate(sorted({user for user, _, _ in cells}))
        }
        self.matrix = np.zeros((len(self.movies), len(self.users)), order="F")
        for user, movie, rating in cells:
            self.matrix[self.movies[movie], self.users[user]] = rating
        self.dots = self.matrix @ self.matrix.T
        self.merges = geometry.ward(geometry.distances(self.z()))

    def z(self):
        return geometry.scaler(self.matrix)(self.matrix)

    def clusters(self, height):
        return geometry.labels(
            len(self.movies), [merge for merge in self.merges if merge[2] < height]
        )

    def predict(self, clusters, user, movie):
        if movie not in self.movies:
            return 0.0, "unknown_item"
        row = self.movies[movie]
        if user not in self.users:
            return self.matrix[row].mean(), "unknown_user"
        ratings = self.matrix[:, self.users[user]]
        weights = self.dots[row] * (clusters == clusters[row]) * (ratings != 0)
        if not weights.any():
            return self.matrix[row].mean(), "zero_weight"
        return weights @ ratings / weights.sum(), "weighted"

    def recommendations(self, height):
        clusters = self.clusters(height)
        movies = np.array(list(self.movies))
        intra_cluster_weights = self.dots * (clusters[:, None] == clusters)
        for user, column in self.users.items():
            ratings = self.matrix[:, column]
            weights = intra_cluster_weights[ratings != 0]
            total_weight = weights.sum(axis=0)
            weighted_sum = ratings[ratings != 0] @ weights
            candidates = np.flatnonzero((ratings == 0) & (total_weight > 0))
            predictions = weighted_sum[candidates] / total_weight[candidates]
            for rank, index in enumerate(
                np.lexsort(
                    (candidates, -total_weight[candidates], -predictions.round(9))
                )[:10],
                start=1,
            ):
                yield user, rank, movies[candidates[index]], predictions[index]

    def error(self, height, test):
        clusters = self.clusters(height)
        errors = [
            abs(self.predict(clusters, user, movie)[0] - rating)
            for user, movie, rating in test
        ]
        return np.mean(errors) if errors else None


class Movies(Files):
    @cached_property
    def cells(self):
        """The latest ratings, sorted by a seeded hash of user and movie for deterministic splits."""
        cells = [
            (*key, rating)
            for key, (_, rating) in latest_ratings(self.rows("ratings")).items()
        ]
        return sorted(
            cells,
            key=lambda cell: hashlib.md5(
                f"42:{cell[0]}:{cell[1]}".encode()
            ).hexdigest(),
        )

    @cached_property
    def test(self):
        return self.cells[: math.ceil(len(self.cells) / 10)]

    @cached_property
    def train(self):
        return self.cells[len(self.test) :]

    @cached_property
    def full_model(self):
        return DenseModel(self.cells)

    @cached_property
    def trained_model(self):
        return DenseModel(self.train)

    def movie_clusters(self, height=200):
        clusters = self.full_model.clusters(height)
        return [
            (movie, c, (clusters == c).sum())
            for movie, c in zip(self.full_model.movies, clusters, strict=True)
        ]

    def movie_cluster_genres(self, height=200):
        genres = {
            movie: set((text or "").split("|")) - {""}
            for movie, _, _, text in self.rows("movies")
        }
        pairs = (
            (c, genre)
            for movie, c, _ in self.movie_clusters(height)
            for genre in genres.get(movie, ())
        )
        return geometry.ranked_counts(Counter(pairs))

    def movie_cluster_extents(self, height=200):
        z = self.full_model.z()
        clusters = self.full_model.clusters(height)
        return [(c, *geometry.extents(z[clusters == c])) for c in np.unique(clusters)]

    def refit_movie_model(self, height=200, old_height=None):
        events = self.rows("ratings") + [row[1:] for row in self.load_rating_files()]
        model = DenseModel(
            [(*key, rating) for key, (_, rating) in latest_ratings(events).items()]
        )
        old_labels = {
            movie: cluster
            for movie, cluster, _ in self.movie_clusters(old_height or height)
        }
        new_labels = dict(zip(model.movies, model.clusters(height), strict=True))
        overlaps = geometry.ranked_counts(
            Counter(
                (new_labels[movie], cluster) for movie, cluster in old_labels.items()
            )
        )
        predecessors = {
            cluster: old_cluster
            for cluster, old_cluster, _, rank in overlaps
            if rank == 1
        }
        return [
            (movie, old_labels.get(movie), cluster, predecessors.get(cluster))
            for movie, cluster in new_labels.items()
        ]

    def place_new_movies(self, height=200):
        historical_ratings = latest_ratings(
            event for event in self.rows("ratings") if event[3].year < 2024
        )
        model = DenseModel(
            [(*key, rating) for key, (_, rating) in historical_ratings.items()]
        )
        vectors = {}
        for user, movie, rating in self.cells:
            if model.movies and movie not in model.movies:
                vector = vectors.setdefault(movie, np.zeros(len(model.users)))
                if user in model.users:
                    vector[model.users[user]] = rating
        clusters = model.clusters(height)
        z = model.z()
        standardize = geometry.scaler(model.matrix)
        sizes = np.bincount(clusters)
        centroids = np.array(
            [z[clusters == c].mean(axis=0) for c in np.unique(clusters)]
        )
        for movie, vector in vectors.items():
            heights = np.sqrt(2 * sizes / (sizes + 1)) * np.linalg.norm(
                centroids - standardize(vector), axis=1
            )
            yield movie, heights.round(9).argmin(), heights.min(), bool(
                heights.min() < height
            )

    def predict_one_rating(self, height=200):
        return [
            (
                416,
                319,
                *self.full_model.predict(self.full_model.clusters(height), 416, 319),
            )
        ]

    def predict_requested_ratings(self, height=200):
        clusters = self.full_model.clusters(height)
        requests = {row[:3] for row in self.rows("rating_requests")}
        return [
            (*request, *self.full_model.predict(clusters, *request[1:]))
            for request in requests
        ]

    def recommend_movies(self, height=200):
        return self.full_model.recommendations(height)

    def holdout_evaluation(self, height=200):
        model = self.trained_model
        return [
            (
                len(self.train),
                len(self.test),
                len(set(model.clusters(height))),
                model.error(height, self.test),
            )
        ]

    def holdout_errors(self, height=200):
        clusters = self.trained_model.clusters(height)
        for user, movie, rating in self.test:
            prediction, reason = self.trained_model.predict(clusters, user, movie)
            yield user, movie, rating, prediction, reason, abs(prediction - rating)

    def holdout_height_tuning(self, heights=(50, 100, 200, 400, 800)):
        model = self.trained_model
        return [
            (height, len(set(model.clusters(height))), model.error(height, self.test))
            for height in heights
        ]

    def cross_validation(self, height=200, folds=10):
        for fold in range(min(folds, len(self.cells))):
            test = self.cells[fold::folds]
            train = [
                cell for index, cell in enumerate(self.cells) if index % folds != fold
            ]
            yield fold, len(test), DenseModel(train).error(height, test)

    def rating_bias_baseline(self):
        return [(*key, *stats) for key, stats in fit_biases(self.cells)[1].items()]

    def holdout_error_by_activity(self, height=200):
        rating_counts = Counter(user for user, _, rating in self.train if rating)
        buckets = {}
        for user, _, _, _, reason, error in self.holdout_errors(height):
            buckets.setdefault(2 ** rating_counts[user].bit_length() // 2, []).append(
                (reason == "weighted", error)
            )
        return [
            (bucket, len(rows), *np.mean(rows, axis=0))
            for bucket, rows in buckets.items()
        ]

    def holdout_bias_fallback(self, height=200):
        (mean, biases), errors_by_reason = fit_biases(self.train), {}
        for user, movie, rating, _, reason, error in self.holdout_errors(height):
            offsets = (
                biases[key][1]
                for key in (("user", user), ("movie", movie))
                if key in biases
            )
            errors_by_reason.setdefault(reason, []).append(
                (error, abs(np.clip(mean + sum(offsets), 0.5, 5) - rating))
            )
        return [
            (reason, len(rows), *np.mean(rows, axis=0))
            for reason, rows in errors_by_reason.items()
        ]

    def holdout_recommendation_hits(self, height=200):
        relevant = {(user, movie) for user, movie, rating in self.test if rating >= 4}
        eval_users = {user for user, _ in relevant}
        recommendations = [
            row
            for row in self.trained_model.recommendations(height)
            if row[0] in eval_users
        ]
        for k in range(1, 11):
            pairs = {
                (user, movie) for user, rank, movie, _ in recommendations if rank <= k
            }
            hits = len(pairs & relevant)
            yield k, len(pairs), hits, hits / len(pairs) if pairs else None, (
                hits / len(relevant) if relevant else None
            )


def fit_biases(cells):
    """Fit regularized user and movie biases and return the mean rating and ``{(kind, id): (n, bias)}``."""
    rated = [cell for cell in cells if cell[2]]
    if not rated:
        return 2.75, {}
    user_ids, movie_ids, ratings = map(np.array, zip(*rated, strict=True))
    (users, user_idx), (movies, movie_idx) = (
        np.unique(ids, return_inverse=True) for ids in (user_ids, movie_ids)
    )
    centered = ratings - ratings.mean()
    user_bias = np.zeros(len(users))
    for _ in range(10):
        movie_bias = np.bincount(movie_idx, centered - user_bias[user_idx]) / (
            np.bincount(movie_idx) + 5
        )
        user_bias = np.bincount(user_idx, centered - movie_bias[movie_idx]) / (
            np.bincount(user_idx) + 5
        )
    stats_by_kind = {
        "movie": (movies, np.bincount(movie_idx), movie_bias),
        "user": (users, np.bincount(user_idx), user_bias),
    }
    biases = {
        (kind, key): (n, bias)
        for kind, stats in stats_by_kind.items()
        for key, n, bias in zip(*stats, strict=True)
    }
    return ratings.mean(), biases
