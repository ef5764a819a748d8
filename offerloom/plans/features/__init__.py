"""Feature tables built by cleaning the raw inputs and transforming them to the grain used for product scoring."""
