"""DataFrame transformations. They depend on column names, but not on input or output paths."""
