"""DataFrame-in, DataFrame-out operators over workflow histories."""
