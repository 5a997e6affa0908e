"""Column expressions for row-level business rules, each defined once using Spark built-ins."""
