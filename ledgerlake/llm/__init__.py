"""Preparing text collections for language-model training.

Each module holds one operator: a DataFrame function that works on any table
with the named text or key columns, and beside it the job that reads a folder
of tables and returns the operator's result in a fixed, compact form.

Tables hold one row per document. A null text has no words and no characters
everywhere in this package. Rows are never dropped unless an operator's
purpose is to filter; then its docstring says which.
"""
