SELECT id, name, email, created_at FROM customers_now
