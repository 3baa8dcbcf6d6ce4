"""Declarative data quality checks, the quality gate, and tools for root cause analysis."""
