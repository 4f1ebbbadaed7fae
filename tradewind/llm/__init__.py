"""Operators for preparing text corpora: filtering, deduplication, scoring and mixing.

Nothing else in the library imports this subpackage.
"""
