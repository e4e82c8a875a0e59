"""The energy computations, composed from the operators."""
