"""Structured Streaming jobs over file-arrival notifications."""
