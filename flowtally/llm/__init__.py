"""Operators that turn a web crawl into a training corpus for language models.

Nothing else in the library depends on this subpackage. Predefined queries are in `queries`.
"""
