"""Readers for the landed feeds, the landed API responses and the warehouse."""
