"""Sales, customer, payment, delivery and search analytics. Each analysis takes a Shop and returns a DataFrame."""
