"""User click-through rate models for explaining experiment results and increasing test power."""
