"""Prepare text for training language models: extract, filter, deduplicate, score, mix and encode it.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns; see ``corpus`` for how irregular rows are handled.
Nothing else in the library depends on this package.
"""
