"""Column expressions: parsing of delivered text, normalisation and synthetic profiles."""
