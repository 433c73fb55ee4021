"""Preparing document corpora for language-model training: filters, duplicate detection, scoring and packing."""
