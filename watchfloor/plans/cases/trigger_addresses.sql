-- The addresses under investigation.
SELECT unnest(['203.0.113.66', '198.51.100.23']) AS address
