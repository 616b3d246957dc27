"""Market basket and customer mining: product pairs, frequent itemsets, product graphs and customer similarity."""
