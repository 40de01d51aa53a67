"""Evaluate saved models on held-out terms."""
