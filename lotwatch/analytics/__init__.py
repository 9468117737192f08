"""Client, dealer and market analytics over the collected offers."""
