"""Sources and sinks: CSV and Parquet layers, the catalog, document collections, run folders."""
