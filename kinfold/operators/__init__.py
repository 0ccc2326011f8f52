"""Distributed operators that take and return DataFrames.

Two schemas are used throughout: *points* are ``(id bigint, vec array<double>)`` with unique ids and finite,
equal-length vectors, and rating matrix *cells* are ``(user_id, movie_id, rating)`` with one row per user and movie.

- Joins and data movement: ``joins``, ``grid``, ``ordering``, ``sampling``, ``batches``, ``copies``
- Point statistics: ``moments``, ``scaling``, ``extents``, ``labels``
- Clustering: ``ward``, ``cuts``, ``sweep``, ``assignment``, ``coarse``, ``chunked``
- Other point models: ``discriminant``, ``nearest``
- Sparse linear algebra: ``sparse_vectors``, ``tiling``, ``products``, ``similarity``
- Ratings: ``ratings``, ``prediction``, ``recommendation``, ``factors``
"""
