"""Operators that turn a web crawl into training data for language models.

Each operator takes DataFrames and the names of its input columns; ``queries`` applies them to
the tables in a data directory. The rest of the library does not depend on this package.
"""
