"""DataFrame -> DataFrame transforms; no side effects."""
