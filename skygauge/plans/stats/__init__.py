"""Jobs that backfill, repair, compact and export the window statistics table."""
