"""Operators that prepare text and dialogue for training language models."""
