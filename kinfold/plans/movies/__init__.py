"""Movie rating jobs: cluster movies by their user ratings, predict ratings and evaluate prediction error."""
