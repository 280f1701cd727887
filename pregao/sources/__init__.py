"""Raw and refined zones: Parquet readers, writers and the catalog table."""
