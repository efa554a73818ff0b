"""Data quality checks: reconciliation of totals, unit consistency, referential integrity and key uniqueness."""
