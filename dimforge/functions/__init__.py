"""Column expressions shared by the operators: tiers, bitmasks, slots and properties."""
