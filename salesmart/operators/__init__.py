"""Reusable DataFrame operators: dense keys, lookups, quality checks, inspection."""
