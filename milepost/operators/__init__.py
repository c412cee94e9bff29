"""Generic DataFrame operators that have no telemetry-specific logic and stay parallel under key skew."""
