"""Rankings, the daily summary, and LLM-generated insights."""
