"""Column expressions: keys and ids, message parsing, HTML text."""
