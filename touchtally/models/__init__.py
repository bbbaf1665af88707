"""Statistics and predictive models.

Spark aggregates the rows into counts, sums or a matrix whose size depends on the number of campaigns and
channels; Python only works on those aggregates. No model is fitted on a sample, and all results are reproducible.
"""
