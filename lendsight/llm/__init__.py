"""Preparing text corpora for language-model training: cleaning, deduplication, search, tokenization and packing.

Operators take and return DataFrames and work on whole tables; ``lendsight.llm.jobs``
applies them to a data folder with production parameters. Tables are keyed by an id
column (``doc_id``) that may repeat or be null: a row is then told apart by its text.
"""
