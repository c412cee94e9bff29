"""Conversion of device ticks and provider responses into bus messages."""
