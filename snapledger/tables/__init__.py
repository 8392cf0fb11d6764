"""Table storage: directories of Parquet files and a small journal that tracks which are committed."""
