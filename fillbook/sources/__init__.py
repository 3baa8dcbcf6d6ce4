"""Readers and writers for Parquet inputs, CSV deliveries, stored tables and the warehouse."""
