"""Operators that prepare a text corpus for training language models. ``jobs`` applies them to stored tables."""
