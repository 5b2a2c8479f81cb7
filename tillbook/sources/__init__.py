"""Table I/O: declared schemas, storage backends, the warehouse and scratch storage."""
