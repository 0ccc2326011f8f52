"""Streaming jobs, with the same calling convention as the batch jobs in ``plans``.

Each call processes the files that have arrived since the last call with the same ``output``, in micro-batches
of ``files_per_batch``, and returns the stored result. Schedule it as often as results are needed.
Late data is never dropped, and a job can be interrupted at any point without data loss or duplication.
"""
