"""Column expressions for the values found in ads, task sheets and URLs."""
