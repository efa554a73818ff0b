"""Staging and core models that standardize and compare the two sources."""
