"""Readers for daily extracts, workbook folders and exported tables."""
