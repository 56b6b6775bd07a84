"""Operators that prepare training text: scoring, scans, de-duplication, mixing, encoding, search."""
