"""Schemas, raw-table loading, text files, landed API pages and stored HTML pages."""
