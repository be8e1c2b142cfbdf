"""Operators for preparing training text: filtering, de-duplication, scoring, mixing and packing of documents."""
