"""Data quality checks that validate the stored tables against their declared rules."""
