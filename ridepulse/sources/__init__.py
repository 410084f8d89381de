"""Readers and writers: raw exports, the published snapshot and CSV report exports."""
