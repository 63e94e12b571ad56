"""Column-level helpers: rounding, labels, codes and derived rates."""
