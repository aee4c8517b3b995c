"""Training-data operators: cleaning, deduplicating, scoring, tokenizing and packing text corpora.

Each module holds one operator that works on any table with an id and a text
column, and a thin job ``(spark, base)`` that applies it to the tables under a
folder. Nothing else in the library imports this subpackage.
"""
