"""Comparison of DataFrames with expected rows."""


def rows(df, *cols):
    """Sorted tuples of the given columns, for order-insensitive comparison."""
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)
