"""Column expressions: tokens, request times, calendar parts, and pair/triple generators."""
