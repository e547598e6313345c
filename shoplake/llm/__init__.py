"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``, ``lang``,
``source``) and a query function ``(spark, base_dir)`` that applies it to the whole table.
Nothing else in the package imports this subpackage.
"""
