"""Features, training and signal generation for the next-bar direction model."""
