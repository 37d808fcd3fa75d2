"""Normalize free text into join keys: species names, move tokens and move slugs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace.

    Spark's built-in ``trim`` does not remove tabs, line breaks or non-breaking spaces.
    """
    return F.regexp_extract(text, r"(?sU)\S(?:.*\S)?", 0)


def lookup_name(species: Column | str) -> Column:
    """Normalize a request or response species name. Nulls stay null, so they never match."""
    return F.lower(strip(species))


def roster_name(species: Column | str) -> Column:
    """Normalize a roster species name, replacing null with 'unknown'."""
    return F.coalesce(lookup_name(species), F.lit("unknown"))


def move_tokens(moves: Column | str) -> Column:
    """Split a comma-separated move list into trimmed tokens, keeping empty and duplicate ones."""
    return F.coalesce(F.transform(F.split(moves, ","), strip), F.array())


def move_slug(token: Column | str) -> Column:
    """Convert a move name to its catalog key: 'Calm Mind' becomes 'calm-mind'."""
    return F.replace(F.lower(token), F.lit(" "), F.lit("-"))


def normalize_moves(moves: Column | str) -> Column:
    """Normalize move names for the CSV move filter: 'Calm Mind' becomes 'calmmind'."""
    return F.replace(F.lower(moves), F.lit(" "), F.lit(""))
