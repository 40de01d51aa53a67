"""Student persistence models: Spark ML training, serialization, scoring and feature attribution."""
