"""Readers for landed feed data: payload tables, JSON bodies, CSV exports, HTTP."""
