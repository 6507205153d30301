"""Structured Streaming jobs.

Each job takes ``(spark, data_dir, output_dir=None)``, processes all available data, and returns
its result table. Rerunning a job with the same ``output_dir`` resumes from its checkpoint.
"""
