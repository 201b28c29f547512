"""Text corpus and embedding preprocessing for language model training.

Nothing else in the library depends on this subpackage. Operators that add columns overwrite input columns of the
same name and preserve all others; operators that return a new table read only the columns they reference.
"""
