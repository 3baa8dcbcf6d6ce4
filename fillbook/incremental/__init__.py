"""Jobs that incrementally update stored tables from change feeds, avoiding full rebuilds."""
