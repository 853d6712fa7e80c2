"""Preparation of text corpora for language-model training.

Every module holds one operation: a general function over DataFrames, and the
corpus job ``job(spark, data_dir)`` that applies it to the ``documents``,
``benchmark``, ``labels``, ``conversations`` or ``pages`` tables.
"""
