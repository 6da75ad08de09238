"""Random forests with support for out-of-bag scores and thousands of deep trees, unlike MLlib's.

Large nodes are split as in MLlib, one level per Spark aggregation: each task builds histograms per
node and bin, the histograms are summed by node, and the best splits are collected. For a small node,
each level's histograms would be as large as its samples, so the samples are shuffled once instead
and the receiving task builds the rest of the subtree locally. A fitted model scores rows without a
shuffle. If only the scores of a large forest are needed, rows are shuffled to its subtrees instead,
and no model is assembled. Bootstrap sampling uses a hash of the row ID, so the trees for which a
row is out-of-bag are known.
"""

__all__ = []
