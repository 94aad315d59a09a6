"""Reusable DataFrame operators: lookups, joins, rankings, profiling, versions, components."""
