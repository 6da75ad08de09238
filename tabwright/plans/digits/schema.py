"""Table schemas for the digit images."""

from __future__ import annotations

from tabwright.sources.tables import Table

NUM_PIXELS = 28 * 28
PIXEL_FIELDS = tuple(f"pixel{i}" for i in range(NUM_PIXELS))

TRAIN = Table(
    "digit_train", "row_pos bigint, label int, pixels array<int>", PIXEL_FIELDS
)
TEST = Table("digit_test", "row_pos bigint, pixels array<int>", PIXEL_FIELDS)
