"""Readers and decoders of the captured feeds, landing folders and raw tables."""
