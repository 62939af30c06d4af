"""Parsing, cleaning and validation of raw customers, exchange rates and orders."""
