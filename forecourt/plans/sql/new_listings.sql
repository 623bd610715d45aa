-- The adverts on sale that have no stored listing.
-- uses: first_links
SELECT * FROM first_links ANTI JOIN listings USING (list_id)
