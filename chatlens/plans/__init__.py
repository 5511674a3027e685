"""Batch jobs that maintain tables: the study, its incremental variants and the corpus stores."""
