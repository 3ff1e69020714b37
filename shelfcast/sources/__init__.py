"""Feed readers and table I/O."""
