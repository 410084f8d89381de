"""Cleaning pipelines and dashboard reports, each a lazy DataFrame plan."""
