"""Operators that turn a raw text corpus into training data for a language model.

The rest of the library does not depend on this subpackage.
"""
