"""Feed validation, masking and ingestion driven by a declarative spec."""
