"""Remove repeated substrings using a distributed, prefix-aware merge sort of suffixes."""

from tabwright.llm.substrings.dedup import remove_repeated_substrings

__all__ = ["remove_repeated_substrings"]
