"""Column expressions: date parsing, calendars and text normalization."""
