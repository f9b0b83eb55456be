"""Readers and writers: tables, activity exports and CSV outputs."""
