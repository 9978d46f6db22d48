"""Staging and star schema models, implemented as DataFrame transformations."""
