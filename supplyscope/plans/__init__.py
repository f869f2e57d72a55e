"""Jobs: cleansed tables, marts, reports, incremental loads, models, refresh."""
