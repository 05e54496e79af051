"""Jobs that write to the lake: collect, publish, load, backfill, refresh and recover."""
