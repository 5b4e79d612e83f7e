"""Column expressions for parsing raw feed text and working with run times."""
