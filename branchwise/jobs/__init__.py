"""Batch jobs that validate extracts, publish tables and return metrics on the published output.

Without an output directory, a job performs a dry run in a temporary directory.
"""
