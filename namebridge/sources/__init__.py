"""Schema definitions, readers for tables and manually created files, and writers."""
