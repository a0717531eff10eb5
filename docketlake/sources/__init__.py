"""Readers for the feeds' saved files, the raw archive and the stored dataset."""
