"""Expected result schemas and required output tables for each job, and a job runner that validates both."""

from pathlib import Path

_RATING_MODEL_TABLES = "model/cells model/movies model/users model/summary"
