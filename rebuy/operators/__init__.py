"""DataFrame transformations for cleaning, features, labels, evaluation and reports."""
