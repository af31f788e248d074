"""Text corpus preprocessing for LLM training. Nothing else in the library depends on this package.

Operators take and return DataFrames; ``jobs`` runs each one on a data folder. Operators that add columns preserve
all rows and all other columns, and overwrite any existing column with the same name.
"""
