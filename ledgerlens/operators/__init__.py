"""DataFrame-to-DataFrame operators: features, scoring, reports, evaluation, distributions."""
