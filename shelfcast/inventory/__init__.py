"""Inventory and supplier order analytics: replenishment, stockouts and shrinkage."""
