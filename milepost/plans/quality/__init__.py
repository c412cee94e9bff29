"""Data quality audits for the message bus and stored records."""
