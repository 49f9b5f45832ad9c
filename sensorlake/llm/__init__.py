"""Operators that prepare text corpora for training language models.

Each module holds one operator: it takes DataFrames and parameters and returns a
DataFrame. `jobs` binds the operators to the tables of a data folder."""
