"""Preparation of text and embedding collections for training language models."""
