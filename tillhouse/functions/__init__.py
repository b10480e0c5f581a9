"""Column expressions for cleaning raw values, parsing file names and CSV, and money arithmetic."""
