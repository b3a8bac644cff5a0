"""Output storage: Parquet tables and exports that are replaced atomically."""
