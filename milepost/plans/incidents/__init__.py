"""Incidents, their impact and nearby emergency services."""
