"""Merge orders from all ingestion pipelines and build the sales tables and star schema from them."""
