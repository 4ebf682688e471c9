"""Column expressions: clock text, map projection and planar geometry."""
