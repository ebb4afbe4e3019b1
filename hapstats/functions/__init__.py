"""Column-expression helpers: missing-value rules, labelled bins, rounding."""
