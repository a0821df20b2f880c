"""Reusable DataFrame operators: relational, aggregate, ordering, sampling, layout."""
