"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``,
``text`` and any further columns); :mod:`reqflow.llm.jobs` applies them to a
folder of Parquet tables.
"""
