"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface; `jobs` applies
them to a folder of tables. Text is read in whole Arrow batches and split into
words with numpy (`words`), or handled by Spark expressions alone.
"""
