"""Readers for the telemetry tables and raw input files."""
