"""Prepare a text corpus for language-model training: filter, deduplicate, mix and pack.

Operators take DataFrames and read only the columns they specify. Extra columns never cause name
collisions and pass unchanged through operators that return documents.
``jobs`` applies each operator to a directory of tables.
"""
