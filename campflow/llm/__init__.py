"""Preparation of training text: quality, duplicates, packing, language models, web pages and archives."""
