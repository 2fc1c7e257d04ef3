"""Readers and writers: delivered lines, the partitioned log table, CSV exports."""
