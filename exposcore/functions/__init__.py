"""Column expressions: scoring arithmetic, tag rules and planar geometry."""
