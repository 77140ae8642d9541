"""Jobs that publish: the snapshot table, the daily run, backfills."""
