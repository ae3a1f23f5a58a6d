"""Pricing analytics: price levels, promotions and demand elasticity."""
