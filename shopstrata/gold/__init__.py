"""Gold layer: the star schema, the customer mart and their reconciliation checks."""
