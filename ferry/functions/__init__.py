"""Column-expression helpers: JSON checks, type mapping, name rules."""
