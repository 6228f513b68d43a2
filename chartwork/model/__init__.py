"""Table definitions (columns, keys, defaults and constraints) shared by readers, loads and validation."""
