"""Readers and writers for input tables, CSV case files and logs, saved models and job outputs."""
