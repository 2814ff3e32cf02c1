"""Warehouse loads, organized by layer: staging, detail and marts."""
