"""A Jaccard self-join on word shingles with adaptive multi-match prefixes."""
