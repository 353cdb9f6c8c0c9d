"""Column expressions for entity ids, entity types and text."""
