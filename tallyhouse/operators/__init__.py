"""DataFrame transformations: cleaning, the star schema, analysis views and quality checks."""
