"""Structured Streaming jobs. Each job stores its tables and checkpoints under one directory."""
