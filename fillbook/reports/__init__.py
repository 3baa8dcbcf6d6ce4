"""Dashboard tables for trading, fees and the customer base."""
