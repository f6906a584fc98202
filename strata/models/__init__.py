"""Spark ML models trained on the lake: listing type from name, location clusters, closure risk."""
