"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames of documents, pages or
conversations.  ``queries`` applies the operators to whole tables.
"""
