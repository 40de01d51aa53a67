"""Reports for advisors and planners."""
