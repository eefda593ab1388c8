"""Preparing text, vectors and conversations for training language models."""
