"""Sentiment scorers and topic models for text."""
