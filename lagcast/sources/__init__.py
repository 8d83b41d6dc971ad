"""Data I/O: schema definitions, validating readers and an output store with atomic commits."""
