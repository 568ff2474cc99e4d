"""Column expressions: integer time arithmetic, text formats and the Avro record codec.

Everything here is a built-in Spark expression, so it runs inside whole-stage code generation.
"""
