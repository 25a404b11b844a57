"""Operators take DataFrames and return DataFrames.

They do not read or write the store's tables. Operators that reuse an intermediate result, or need to measure
its size, compute it eagerly and materialize it in the shared directory.
"""
