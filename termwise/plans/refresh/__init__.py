"""Scheduled pipelines that chain several jobs."""
