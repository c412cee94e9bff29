"""Corpus preprocessing for language model training: filter, deduplicate, sanitise, mix and pack.

The rest of Milepost does not depend on this subpackage.
"""
