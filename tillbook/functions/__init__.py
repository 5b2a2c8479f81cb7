"""Column expressions. All use only built-in Spark functions and support code generation."""
