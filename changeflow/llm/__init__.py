"""Preparing text corpora for training language models: duplicates, quality, language,
licences, benchmark leaks, main text of web pages, sharding and packing."""
