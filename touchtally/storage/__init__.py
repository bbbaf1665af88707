"""Idempotent writes, so that an interrupted job can safely be rerun."""
