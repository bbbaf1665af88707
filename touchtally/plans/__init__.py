"""End-to-end, idempotent batch jobs that read input, run operators and write results."""
