"""Operators that prepare text corpora for language-model training, as Spark jobs.

Every operator takes a DataFrame of documents (``doc_id``, ``text``, ...) and has a thin job of
``(spark, tables_dir)`` that applies it to the ``documents`` table of a folder.
"""
