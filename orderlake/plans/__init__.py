"""Restartable end-to-end jobs that connect sources, ingestion pipelines and tables."""
