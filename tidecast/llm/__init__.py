"""Preparation of text corpora for language-model training, as Spark jobs.

Operators take a DataFrame and the names of its id and text columns. Rows whose id is null
cannot be referred to and are left out of results that are keyed by id.
"""
