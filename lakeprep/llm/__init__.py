"""Operators that turn a web crawl into training data for language models.

Nothing else in the library depends on this package. Each operator adds its columns to the input
DataFrame, replacing any with the same name; ``queries`` provides ready-made jobs that use them.
"""
