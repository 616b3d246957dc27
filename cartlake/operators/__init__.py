"""DataFrame transformations for each pipeline stage, from source exports to reports."""
