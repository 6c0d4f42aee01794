"""Row-level expressions: each function builds a native Spark ``Column``."""
