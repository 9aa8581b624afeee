"""The flows: geo, prices, fact loading and merging, reports, audits, models and analytics."""
