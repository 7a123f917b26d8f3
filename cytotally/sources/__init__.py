"""I/O for Parquet tables, CSV sheets, published releases and shared scratch space."""
