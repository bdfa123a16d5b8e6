"""Operators that turn raw documents and web pages into training data for language models.

Nothing else in the library imports this package; the queries over whole tables
are in :mod:`marquee.llm.queries`.
"""
