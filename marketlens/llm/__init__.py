"""Corpus preprocessing for language-model training: filtering, deduplication, scoring, tokenization and packing.

Operators read only the specified columns, so other input columns never collide with internal ones.
They handle edge cases consistently: null text is treated as empty, rows with a null id are dropped,
and empty input yields an empty result with the usual schema. Ids are integers, and rows with the
same id must be exact duplicates.
"""
