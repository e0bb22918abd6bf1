"""Batch jobs. Each takes a SparkSession and a data directory and returns its result as a DataFrame.

Jobs that also write files take an ``output_dir``, which defaults to a new directory in the workspace.
"""
