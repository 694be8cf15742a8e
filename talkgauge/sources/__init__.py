"""Sources and sinks: input tables, media directories, topics and stored result tables."""
