"""Structured Streaming jobs over line items arriving in a landing folder."""
