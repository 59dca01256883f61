"""Corpus preparation for language-model training: scoring, deduplication,
decontamination, mixing, token files and vector search over documents."""
