"""Preparation of training text for language models.

Each module holds one operator that takes and returns DataFrames, and the job
``job(spark, source_dir)`` that applies it to a whole table of a source folder
(``documents``, ``pages``, ``embeddings`` or ``conversations``).  Nothing else
in the library depends on this package.
"""
