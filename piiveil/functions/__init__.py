"""Column expressions shared by the operators: detection patterns, identity
normalisation, text forms and answer parsing. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""
