"""Used-car price lists that dealers deliver to a drop folder as CSV, JSON Lines or XML."""
