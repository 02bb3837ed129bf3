"""Preparing text corpora for training language models: filters, near duplicates, secrets, tokens and mixing."""
