"""Preparing large text corpora for training language models.

Every module holds one operator with its own general interface and, where a
job over a table folder makes sense, a ready-made job of (spark, folder).
Tables are read by ``corpus.table``; nothing outside this package imports it.
"""
