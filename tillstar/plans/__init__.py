"""Idempotent end-to-end jobs that read from and write to directories."""
