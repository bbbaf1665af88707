"""Shared column expressions: exact monetary arithmetic, dates, keys, additive measures and client scoring."""
