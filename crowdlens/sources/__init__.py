"""Readers and writers: raw text feeds, static files, stored tables, JSON."""
