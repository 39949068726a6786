"""Operators for preparing large text corpora as language-model training data.

Every operator takes Spark DataFrames and returns one; whole texts are read,
and no step gathers a key, a group or the corpus into one task.
"""
