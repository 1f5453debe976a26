"""Report queries, grouped by business domain.

Functions that take ``(spark, data_dir)`` are end-to-end queries over a directory of extracts.
Functions that take DataFrames are the underlying transformations, reused by the jobs and streams.
"""
