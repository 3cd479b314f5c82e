"""Jobs that write: the migration, the incremental migration, upserts and upload replays."""
