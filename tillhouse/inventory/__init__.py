"""Stock levels, stock movements and replenishment planning."""
