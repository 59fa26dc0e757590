"""Readers, decoders and storage for the raw source feeds."""
