"""Column expressions: built-in Spark functions only, so plans stay in codegen."""
