"""Training data preparation for language models: filtering, deduplication, encoding and packing.

Nothing else in chatlens depends on this subpackage. Two conventions apply throughout. A word is
a run of characters other than ASCII whitespace. Token ids are stored as one binary value per text,
four little-endian bytes per id, readable with `numpy.frombuffer(ids, "<u4")`.
"""
