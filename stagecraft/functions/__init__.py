"""Column expressions over variant documents and XML element trees."""
