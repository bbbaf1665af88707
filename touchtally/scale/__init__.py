"""Building blocks that keep tasks even when one key holds a large share of all rows."""
