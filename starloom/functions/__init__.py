"""Column expressions. All use built-in Spark functions, so they stay inside whole-stage code generation."""
