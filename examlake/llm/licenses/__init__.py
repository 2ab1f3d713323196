"""License detection using prioritized signature rules."""
