"""Jobs that write tables and keep them up to date. They are resumable and idempotent."""
