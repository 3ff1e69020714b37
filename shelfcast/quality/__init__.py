"""Data quality checks that block invalid data or report how the pipeline handled it."""
