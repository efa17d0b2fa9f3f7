"""Product clustering, customer preferences and product recommendations."""
