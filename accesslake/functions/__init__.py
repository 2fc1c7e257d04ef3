"""Column expressions: the line grammar, log times, request parts and device classes."""
