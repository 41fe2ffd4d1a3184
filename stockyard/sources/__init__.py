"""Readers for the trading tables and the raw purchase-order files."""

from stockyard.sources.tables import Tables, as_tables

__all__ = ["Tables", "as_tables"]
