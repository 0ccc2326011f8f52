"""CSV ingestion jobs: audit delivered files, load them, and upsert them into the stored tables."""
