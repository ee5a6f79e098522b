-- Each known address with the active indicators that hold it, for both clocks.
-- uses: indicator_versions, listed_networks, address_bits
SELECT address, indicator.*
FROM indicator_versions AS indicator
JOIN (SELECT DISTINCT network_address, width, prefix FROM listed_networks) USING (network_address)
JOIN address_bits ON len(bits) = width AND starts_with(bits, prefix)
WHERE expires_at > clock
