"""Preparation of training text: filters, deduplication, tokens, search and chat formats."""
