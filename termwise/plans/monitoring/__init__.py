"""Monitoring of prediction traffic and student population drift."""
