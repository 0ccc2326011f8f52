"""Slow, single-process reference implementations, written from the job definitions and sharing no code with the jobs."""
