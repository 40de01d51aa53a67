"""Scoring cohorts and prediction requests."""
