"""Readers for tables, raw downloads and the lists that configure a run."""
