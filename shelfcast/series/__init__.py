"""Time-series analysis on a gap-free daily calendar per product."""
