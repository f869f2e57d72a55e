"""Staging specifications, CSV load and export, and the table store."""
