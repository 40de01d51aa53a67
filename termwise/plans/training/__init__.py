"""Fitting, tuning, calibrating and publishing models."""
