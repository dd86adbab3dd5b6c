"""Column-to-column functions: parsing, JSON access, dates and text."""
