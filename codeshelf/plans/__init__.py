"""Loaders and the reports built on the loaded tables."""
