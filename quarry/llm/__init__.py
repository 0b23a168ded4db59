"""Preparing text for language-model training: filters, deduplication, decontamination, sharding and packing."""
