"""Readers and writers for input files, warehouse tables, JSON documents, saved models and databases."""
