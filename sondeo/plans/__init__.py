"""Jobs: each reads the store's tables from a folder and returns a result DataFrame."""
