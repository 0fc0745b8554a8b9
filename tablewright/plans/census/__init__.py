"""Census records: one person per line of headerless CSV files."""
