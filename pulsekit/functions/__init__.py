"""Column-expression helpers: time windows, rule labels, join strategy."""
