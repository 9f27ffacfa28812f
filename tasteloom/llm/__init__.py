"""Prepare text corpora for language-model training: filter, deduplicate, tokenize and pack.

Operators take a DataFrame with ``doc_id`` and ``text``. Null text is treated as empty, empty input
gives an empty result, and other columns are never read, so they cannot cause name collisions.
Each operator's docstring describes how it handles null and duplicate ids.
"""
