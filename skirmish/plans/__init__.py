"""Pipelines that chain multiple jobs."""
