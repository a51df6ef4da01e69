"""Jobs: each reads the log tables from a folder and returns one result."""
