"""Column expressions. They never shuffle, so they work on both batch and streaming DataFrames."""
