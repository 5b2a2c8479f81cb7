"""Settlement plans composed from operators, and queries that expose their steps and outputs."""
