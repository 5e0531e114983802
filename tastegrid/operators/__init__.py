"""Reusable DataFrame transformations for the queries, jobs and streams."""
