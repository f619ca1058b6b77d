"""Readers and writers for the catalogue's inputs and outputs."""
