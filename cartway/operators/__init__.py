"""Reusable DataFrame transformations. None of them reads or references an input path."""
