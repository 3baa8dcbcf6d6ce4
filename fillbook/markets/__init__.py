"""Prices, volumes and participation per instrument."""
