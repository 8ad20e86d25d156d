"""Load planning: request validation, scheduling and detection of already loaded data."""
