"""Batch jobs over the typed tables: cleaning, moves, damage, rankings, tournaments and models."""
