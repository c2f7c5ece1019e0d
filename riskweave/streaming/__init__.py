"""Streaming ingestion and running identifier degrees."""
