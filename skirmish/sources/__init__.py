"""Ingestion jobs for raw files and service responses, and storage conventions for results."""
