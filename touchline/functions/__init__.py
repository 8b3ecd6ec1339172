"""Column-level building blocks: cleaning expressions, attribution rules, metrics."""
