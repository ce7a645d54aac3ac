"""Readers for the input tables, CSV matrices, CSV deliveries and shapefile layers."""
