"""Skirmish: Spark jobs that clean creature rosters, rank them and predict their battles.

Every job takes a session and the directory of input tables, and returns a DataFrame.
Jobs that write output also take an ``output_dir``, which defaults to a new directory
under the session's checkpoint directory.
"""
