"""Streaming jobs that incrementally update a table as Parquet files land in an inbox directory.

Each call processes the available files and then returns, so it can run on a schedule. Calling it
again with the same output directory resumes from the checkpoint, even after an interruption.
"""

from tabwright.streaming.additions import track_additions
from tabwright.streaming.holdings import track_latest_holdings
from tabwright.streaming.pricing import price_arrivals

__all__ = [
    "price_arrivals",
    "track_additions",
    "track_latest_holdings",
]
