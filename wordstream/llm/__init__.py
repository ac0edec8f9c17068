"""Operators for preparing language-model training data.

Each module holds one operator and works on any DataFrame with a text (or
vector, or URL) column; ``queries`` applies them to the stored tables.
"""
