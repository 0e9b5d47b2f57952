"""DataFrame-to-DataFrame transformations with no table reads or writes."""
