"""Column functions: text folding, classes and bands, report formatting."""
