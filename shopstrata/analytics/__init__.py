"""Exact reports on sessions, sales, customers, products and retail invoices."""
