"""Jobs that process plain text files."""
