"""Preparation of text corpora for language-model training: deduplication,
filtering, decontamination, formatting and mixing of documents."""
