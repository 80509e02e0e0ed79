"""Structured Streaming versions of the payment and order marts."""
