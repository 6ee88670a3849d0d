"""Readers and writers for input tables, CSV exports, stage outputs and updatable tables."""
