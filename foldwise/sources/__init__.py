"""Readers and writers: typed tables, CSV, text, zip archives, image directories and saved models."""
