"""Shared Column expressions for text normalization and combat rules."""
