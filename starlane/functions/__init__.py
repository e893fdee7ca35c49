"""Column expressions for money, dates, CSV parsing, geometry and labels."""
