"""Reports on sales, products, customers and the order lifecycle."""
