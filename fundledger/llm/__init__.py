"""Preparation of text corpora for language-model training: near-duplicate
and passage removal, quality and language models, benchmark
decontamination, token encoding, archives, indexes and sharding.

Nothing outside this package imports it."""
