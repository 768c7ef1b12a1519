"""Text corpus preprocessing for language model training.

Operators take DataFrames and the names of their input columns. Other columns are ignored or
passed through, regardless of their names. `queries` applies each operator to a directory of
tables. Nothing else in the library imports this subpackage.
"""
