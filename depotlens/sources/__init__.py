"""Readers for the archive's sources and parsers for its raw downloads."""
