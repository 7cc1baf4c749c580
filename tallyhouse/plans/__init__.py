"""Batch pipelines for the four business domains.

Every package has two layers. Transformations take and return DataFrames. Jobs, in the ``jobs`` modules, take
``(spark, data_dir)`` and optional parameters, read the input tables, write any output tables and return a result.
"""
