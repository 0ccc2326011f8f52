"""Music catalogue jobs: cluster tracks by their audio features and compare the clusters with genres."""
