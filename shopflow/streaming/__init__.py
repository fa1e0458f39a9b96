"""Structured Streaming jobs over the behavior log read in arrival order."""
