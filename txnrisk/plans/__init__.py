"""Batch jobs.

Each job takes ``(spark, data_dir)``, reads its tables from that directory and returns a DataFrame.
Jobs that also write files take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Scoring jobs take a ``model_dir``; by default they use the production
model, whose tables are stored in ``data_dir``.

The ``*_sql`` modules provide reference implementations in DuckDB SQL.
"""
