"""Near-duplicate detection using one-permutation MinHash, LSH banding and star-graph edges."""

from tabwright.llm.near_dedup.linking import drop_near_duplicates, find_near_duplicates
from tabwright.llm.near_dedup.minhash import MinHash

__all__ = ["MinHash", "drop_near_duplicates", "find_near_duplicates"]
