"""Column expressions: period from a path, exact-code decoding, lenient ages, bands and answer predicates."""
