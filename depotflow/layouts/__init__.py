"""Parsers for each input format: three tracker feeds and three manually maintained workbook layouts."""
