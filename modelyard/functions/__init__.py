"""Row-level helpers: column expressions and per-image operations."""
