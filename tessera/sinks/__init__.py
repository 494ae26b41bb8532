"""Writers: report bundles as one JSON or XML document, and Parquet tables."""
