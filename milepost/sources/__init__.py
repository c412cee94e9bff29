"""Data sources and storage: tables, the message bus and shared folders."""
