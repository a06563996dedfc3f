"""Readers and writers of landing files and layered tables."""
