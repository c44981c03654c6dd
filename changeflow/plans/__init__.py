"""Jobs: each reads a folder of captured tables and returns a DataFrame."""
