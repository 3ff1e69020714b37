"""The Silver layer: typed, validated tables built from the raw feeds."""
