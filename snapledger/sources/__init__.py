"""I/O for input tables, delimited files and job workspaces."""
