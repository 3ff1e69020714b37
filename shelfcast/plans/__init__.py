"""End-to-end jobs that read from and publish to a warehouse folder."""
