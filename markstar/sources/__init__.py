"""Reading and writing mart tables: declared schemas, versioned folders, CSV, generator."""
