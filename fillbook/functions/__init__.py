"""Column expressions shared by all jobs: text normalization, exact decimal arithmetic, dates and business rules."""
