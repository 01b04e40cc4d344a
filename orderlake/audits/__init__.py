"""Data quality audits of the ingestion lanes and the merge results."""
