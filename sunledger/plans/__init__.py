"""Analyses implemented as DataFrame transformations, independent of where tables are stored."""
