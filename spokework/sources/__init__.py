"""Readers for every input format: trip files, archives, shapefiles, CSV lists and JSON."""
