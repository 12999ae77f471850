"""Loads: each transforms one landed feed into a golden table, and most also write a raw table."""
