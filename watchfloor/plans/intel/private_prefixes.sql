-- The leading bits of the private networks, with the width of their addresses.
-- uses: private_networks, address_bits
SELECT len(bits) AS width, left(bits, prefix_length) AS prefix
FROM private_networks JOIN address_bits USING (address)
