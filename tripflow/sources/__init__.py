"""Readers for the raw inputs and writers for the layers, tables and logs."""
