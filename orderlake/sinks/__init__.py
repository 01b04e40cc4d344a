"""Output sinks: Parquet tables with atomic writes and a quarantine folder for rejected files."""
