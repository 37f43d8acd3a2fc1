"""Whole jobs over a folder of vendor exports."""
