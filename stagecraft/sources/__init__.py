"""Readers for staged files: versions, CSV lines, JSON and XML bodies."""
