"""Jobs that backfill the streaming tables from the archived logs."""
