"""DataFrame-to-DataFrame operators of the tagging and feed jobs."""
