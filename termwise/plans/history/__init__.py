"""The student-term feature table."""
