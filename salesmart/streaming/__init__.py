"""Continuous ingestion of arriving files and continuously maintained rep facts."""
