"""End-to-end warehouse jobs, from file ingestion to the daily summary."""
