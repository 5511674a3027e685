"""I/O for corpora, materialised stages, committed batches and scratch storage."""
