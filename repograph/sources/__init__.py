"""Readers and writers for the archive, text graph files and result tables."""
