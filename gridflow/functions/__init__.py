"""Column expressions: built-in Spark functions only, so every one stays in
whole-stage code generation and works the same in batch and streaming plans."""
