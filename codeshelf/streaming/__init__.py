"""Structured Streaming versions of staging and loading."""
