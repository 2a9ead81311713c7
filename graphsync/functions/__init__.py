"""Column functions: property decoding and canonical forms, keys and ids, drop times."""
