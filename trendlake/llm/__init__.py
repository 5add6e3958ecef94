"""Preparation of text corpora for language models.

Each module holds one operator with its general interface and the job that applies it to the
stored tables ``documents``, ``pages``, ``benchmark`` and ``conversations``.
"""
