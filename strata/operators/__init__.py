"""Reusable DataFrame operators: replayed upserts, lookups, rules and sketches."""
