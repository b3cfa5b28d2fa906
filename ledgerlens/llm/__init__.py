"""Operators for preparing language-model training corpora at scale.

Every module holds one operator with its own general interface and the
ready-made job ``(spark, tables_dir) -> DataFrame`` that applies it to a whole
table.  Nothing else in the library imports this package.
"""
