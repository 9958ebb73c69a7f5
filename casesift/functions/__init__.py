"""Column expressions: cell parsing, rounding, activations, losses and tail probabilities."""
