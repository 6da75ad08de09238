"""Sequence table schema. ``terms`` holds comma-separated integers of any size, in order."""

from __future__ import annotations

from tabwright.sources.tables import Table

SEQUENCES = Table("integer_sequences", "id bigint, terms string")
