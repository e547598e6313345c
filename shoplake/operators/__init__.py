"""DataFrame -> DataFrame operators. Each works on batch DataFrames; those marked in their
docstrings also work on streaming DataFrames."""
