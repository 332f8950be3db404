"""Corpus preparation for language model training: filtering, deduplication, decontamination, archives and mixing.

The rest of the library does not depend on this package.
"""
