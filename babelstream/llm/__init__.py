"""Preparing text corpora for language-model training: de-duplication, quality,
toxicity and language-model scores, mixing, formatting, packing and search."""
