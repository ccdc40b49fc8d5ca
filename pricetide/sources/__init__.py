"""Reading and landing raw deliveries: raw tables, CSV dialects, archives,
the load manifest, and full and incremental loads."""
