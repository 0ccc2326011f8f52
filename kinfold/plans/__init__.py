"""Batch jobs. Each is a function ``job(spark, data, output=None, **options)`` that returns a DataFrame.

``data`` is the location of the input tables (see ``sources.inputs.DataLocation``). The result, and any
models and reports, are written as tables under ``output``. Without ``output``, jobs whose purpose is
to persist data write to a new directory under ``spark.checkpoint.dir``; the others only return
their result.
"""
