"""Order, product, customer and trend reports built on silver to complement the gold tables."""
