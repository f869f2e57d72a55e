"""Structured Streaming jobs driven by arriving receipts and order lines."""
