"""Row-level expressions that never trigger a shuffle."""
