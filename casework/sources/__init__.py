"""Readers for landed raw rows and for paged JSON feed pages."""
