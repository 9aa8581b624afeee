"""Structured Streaming flows over landed feed pages and arriving facts."""
