"""Column expressions for numbers, vectors and text fields, and conversions between Arrow and NumPy."""
