"""Readers of raw exports, publishing of table generations and catalog binding."""
