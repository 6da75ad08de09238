"""Nearest-neighbour join by Euclidean distance.

Each vector is reduced to a low-dimensional sketch, and the distance between two sketches is a lower
bound on the true distance. The corpus is partitioned into cells of similar sketches. Each query
first searches its own cell, which gives an upper bound on the distance to its k-th neighbour.
Stored blocks of queries are then paired with stored blocks of the corpus, which avoids replicating
queries per cell. Within each pair, cells beyond the bound are pruned, and exact distances are
computed only for candidates that pass the sketch filter. Oversized cells are split into tiles of
bounded size.
"""

__all__ = []
