"""Readers of landing data, control tables and source systems."""
