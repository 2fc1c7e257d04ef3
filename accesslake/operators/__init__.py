"""Lazy DataFrame-to-DataFrame operators over delivered lines and log records."""
