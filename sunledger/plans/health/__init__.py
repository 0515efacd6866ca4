"""Cancer statistics and their relationship to UV exposure."""
