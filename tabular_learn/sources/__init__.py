"""Inputs: project tables, tab-separated files (as lines or as paths) and storage helpers."""
