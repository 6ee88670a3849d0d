"""Corpus preparation for language model training.

Covers filtering, deduplication, decontamination, licence and PII scanning, and tokenised output.
Nothing else in hamsieve depends on this package.
"""
