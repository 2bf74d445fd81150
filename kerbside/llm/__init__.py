"""Operators that turn a text corpus into training data. Nothing else in Kerbside depends on this package."""
