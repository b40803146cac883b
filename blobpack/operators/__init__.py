"""Storage-agnostic DataFrame transformations: row numbering, sharding and joins."""
