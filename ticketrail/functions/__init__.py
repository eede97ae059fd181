"""Column expressions for business times, dates, sales channels and kitchen stations."""
