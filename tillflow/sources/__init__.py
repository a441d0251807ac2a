"""Event sources: landing directories, archives, stored tables and the load generator."""
