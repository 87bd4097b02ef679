"""Preparing text corpora for language-model training: filtering, de-duplication, tokenisation and sharding.

Every operator takes a DataFrame with at least ``doc_id`` and ``text`` and
leaves other columns alone.  The ``*_report`` functions run an operator over
the ``documents`` table of a folder and return one digest row per document.
"""
