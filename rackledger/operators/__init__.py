"""Domain-independent DataFrame transformations.

Every operator is designed for skewed input: it pre-aggregates before shuffling, splits ordered work into bounded
partitions, or uses an equi-join whose skewed partitions adaptive query execution (AQE) can split.
"""
