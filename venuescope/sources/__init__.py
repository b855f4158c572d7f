"""Readers and writers for the raw (bronze) tables and payload formats."""
