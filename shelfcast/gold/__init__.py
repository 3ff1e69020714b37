"""The Gold layer: the daily product demand table, built in full or updated incrementally."""
