"""Column expressions: parsing, masking, banding and ratios."""
