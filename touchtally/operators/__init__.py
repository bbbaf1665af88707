"""Reports implemented as DataFrame transformations.

Unless documented otherwise, ``deployments`` holds the rows of the analysis period (see ``Period.select``),
rows are not deduplicated, strings are compared exactly and null is a valid grouping key.
Functions ending in ``_raw`` return the unrounded variant that the file-based job writes.
"""
