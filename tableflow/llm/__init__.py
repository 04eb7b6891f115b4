"""Preparation of language-model training data: archives, quality, duplicates,
benchmark leaks, formatting, token files and sharding.

Each module holds one operator, a function from DataFrames to a DataFrame;
``tableflow.llm.jobs`` applies them to a warehouse folder.
"""
