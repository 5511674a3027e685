"""Text model training on Spark, using manual labels, moderation verdicts or unlabelled text."""
