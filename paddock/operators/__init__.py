"""Generic DataFrame operators; they know column names, not racing."""
