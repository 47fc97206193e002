"""Preparing text corpora for language-model training: filtering, scoring,
near-duplicate removal, tokenising, packing, page extraction and archives."""
