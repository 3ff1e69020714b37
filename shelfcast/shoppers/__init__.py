"""Clickstream analytics for visitors, carts and purchases."""
