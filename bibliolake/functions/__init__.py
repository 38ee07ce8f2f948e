"""Column-level functions: text repair and cleaning, JSON parsing and rendering, author cards."""
