"""Jobs: each reads tables from a folder and returns (or writes) one result DataFrame."""
