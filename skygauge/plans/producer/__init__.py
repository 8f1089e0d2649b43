"""Jobs that publish recorded poll responses and report data loss."""
