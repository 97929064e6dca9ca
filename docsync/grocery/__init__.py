"""Grocery documents: variants of products with the items that vendors sell in delivery zones."""
