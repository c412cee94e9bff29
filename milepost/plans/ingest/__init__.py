"""Ingestion from the message bus into the data lake."""
