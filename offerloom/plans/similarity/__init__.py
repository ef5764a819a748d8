"""Look-alike modelling: nearest neighbour search and offers ranked by k-NN vote."""
