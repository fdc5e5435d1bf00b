"""Operators that prepare text corpora, pages and vectors for training language models.

Each module holds one operator with a general interface and a ``run_*(spark, data_dir)`` job that
applies it to a whole table. Nothing outside this subpackage imports it.
"""
