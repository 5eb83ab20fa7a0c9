"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames; ``queries`` holds the ready-made
jobs over a folder of tables.
"""
