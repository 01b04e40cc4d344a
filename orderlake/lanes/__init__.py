"""DataFrame transformations for each ingest lane. These modules perform no I/O."""
