"""Preparation of text corpora for language-model training: packing, de-duplication, filters, search."""
