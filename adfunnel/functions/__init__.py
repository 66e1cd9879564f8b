"""Column expressions for CSV fields, JSON documents, numbers and literals."""
