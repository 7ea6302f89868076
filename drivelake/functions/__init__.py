"""Column expressions. All run inside the JVM; a ``str`` argument is a column name or a SQL expression."""
