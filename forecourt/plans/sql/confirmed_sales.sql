-- For each newly sold advert, the first page since then that states both of its dates.
-- uses: newly_sold, advert_fields
SELECT list_id, fetch_id, date_posted, date_updated, make_timestamp(epoch_us(fetched_at))::DATE AS date_scraped,
       (date_updated - date_posted)::INTEGER AS days_to_sell
FROM newly_sold JOIN advert_fields ON url = query_url
WHERE fetched_at >= first_seen_sold AND days_to_sell IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY list_id ORDER BY fetched_at, fetch_id) = 1
