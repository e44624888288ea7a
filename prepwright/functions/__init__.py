"""Row-level expressions that take and return a ``Column``."""
