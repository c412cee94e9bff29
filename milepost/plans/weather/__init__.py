"""Roadside weather and air quality analytics."""
