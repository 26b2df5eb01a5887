"""Readers for tables, landed downloads, GeoJSON layers and the region list."""
