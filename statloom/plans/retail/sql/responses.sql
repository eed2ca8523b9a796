SELECT unnest(['quantity', 'price']) AS test
