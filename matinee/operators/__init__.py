"""DataFrame transformations: cleaning, KPI tables, and skew-safe building blocks."""
