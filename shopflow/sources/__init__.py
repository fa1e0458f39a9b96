"""Readers for the input tables and the shared folder where jobs write their outputs."""
