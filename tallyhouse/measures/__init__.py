"""Named measures that can be evaluated with any grouping and filters, and the reports built on them."""
