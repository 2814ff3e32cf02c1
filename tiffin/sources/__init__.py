"""Schemas, readers and nested record parsers for the three source systems."""
