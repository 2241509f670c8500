"""Chainable DataFrame transformations."""
