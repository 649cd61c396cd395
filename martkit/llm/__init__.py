"""Operators for preparing text corpora: identifiers, tokens, duplicates, quality and language."""
