"""Ingest, validate and serve daily weather observations with Spark."""
