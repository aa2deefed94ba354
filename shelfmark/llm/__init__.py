"""Preparing text corpora for training language models: filtering, deduplication,
decontamination, chat formatting and packing."""
