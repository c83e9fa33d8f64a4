"""Operators that prepare text corpora for language-model training.

Every module holds one operator with a general interface and a job of
(spark, folder of tables) that applies it to a whole table.
"""
