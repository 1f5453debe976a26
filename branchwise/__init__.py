"""Backlog, logistics and stock reports for a multi-branch distributor, on Apache Spark."""
