"""Secret detection and redaction, using a random forest to filter out false positives."""
