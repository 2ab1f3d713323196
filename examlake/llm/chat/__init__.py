"""Format conversations for training as prefix trees that deduplicate shared turns."""
