"""Loads that follow their sources as rows arrive."""
