"""Preparation of large text corpora for language-model training.

Each module holds one operator over a table of documents: quality rules, web archives, shards,
near duplicates, language identification, source mixing, language-model scores, a quality
classifier, repeated passages, benchmark decontamination, spelling variants, hard negatives and chat
formatting.
"""
