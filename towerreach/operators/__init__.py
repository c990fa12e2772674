"""DataFrame-to-DataFrame operators: snapshot building, merging, coverage, reports."""
