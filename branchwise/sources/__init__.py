"""Readers for extracts and writers for reports and tables."""
