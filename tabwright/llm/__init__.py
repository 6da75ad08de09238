"""Text preprocessing for LLM training: filtering, deduplication, formatting and packing.

The rest of the library does not depend on this package.
"""
