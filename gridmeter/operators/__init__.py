"""DataFrame operators: reports, migration, ingest, quality and analytics."""
