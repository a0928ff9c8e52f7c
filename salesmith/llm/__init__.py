"""Operators that turn raw documents, pages, conversations and vectors into training data.

Each module holds one operator with its own interface; ``queries`` applies them to
whole tables and returns compact, comparable results.
"""
