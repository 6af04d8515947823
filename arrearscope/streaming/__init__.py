"""Structured Streaming jobs over the contact log as it arrives."""
