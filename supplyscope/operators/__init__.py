"""Reusable relational steps: deduplication, lookups, per-line aggregates."""

from supplyscope.operators.dedup import dedup_by_key, dedup_latest
from supplyscope.operators.relational import last_receipt_per_line, lookup, share_of_total

__all__ = ["dedup_by_key", "dedup_latest", "last_receipt_per_line", "lookup", "share_of_total"]
