"""Data quality: audits of repaired and dropped records, and warehouse integrity checks."""
