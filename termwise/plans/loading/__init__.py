"""Ingestion of source extracts into the warehouse or a database."""
