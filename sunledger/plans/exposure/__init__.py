"""UV exposure by territory."""
