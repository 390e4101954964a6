"""Operators for preparing language-model training data.

Each module holds one operator that takes and returns Spark DataFrames:
tokenising, exact and approximate search, near-duplicate detection, repeated
passages, source mixing, page text, language and quality.
``queries`` applies them to the tables of a data folder.
"""
