"""Approximate metrics from bounded-size sketches, for queries that are expensive to compute exactly."""
