"""Reusable DataFrame transformations used to build the loads and reports."""
