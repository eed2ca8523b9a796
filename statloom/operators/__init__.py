"""Dataset-agnostic DataFrame operators. The columns to operate on are passed as arguments."""
