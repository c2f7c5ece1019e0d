"""Per-row column derivations as built-in Spark expressions."""
