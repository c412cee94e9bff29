"""Models trained on telemetry data."""
