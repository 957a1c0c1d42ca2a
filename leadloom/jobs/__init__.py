"""Jobs that keep a warehouse up to date: full refreshes and incremental merges."""
