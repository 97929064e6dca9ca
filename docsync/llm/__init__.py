"""Operators that turn raw text tables into training data.

Each module holds one operator with its own general interface;
``docsync.llm.jobs`` applies them to whole tables.
"""
