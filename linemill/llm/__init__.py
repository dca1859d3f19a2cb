"""Operators that prepare text corpora for training language models.

Each module holds one operator and its query over the ``documents``,
``embeddings``, ``pages`` and ``labels`` tables; nothing outside this
subpackage imports it.
"""
