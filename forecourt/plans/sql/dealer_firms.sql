-- Each dealer's firm, which holds all the dealers that chains of shared names connect, with the firm's figures.
WITH RECURSIVE named AS (
    SELECT dealer_id, trim(company, ' ') AS name,
           translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS spelling
    FROM dealers
    WHERE name <> ''
), spellings AS (
    SELECT DISTINCT dealer_id, spelling FROM named
), reached (dealer_id, other_id) AS (
    SELECT dealer_id, dealer_id FROM (SELECT dealer_id FROM dealers UNION SELECT dealer_id FROM listings)
    UNION
    SELECT reached.dealer_id, other.dealer_id
    FROM reached JOIN spellings AS own ON own.dealer_id = reached.other_id JOIN spellings AS other USING (spelling)
), members AS (
    SELECT dealer_id, min(other_id) AS firm_id FROM reached GROUP BY dealer_id
), firm_names AS (
    SELECT firm_id, name AS firm_name
    FROM named JOIN members USING (dealer_id)
    GROUP BY firm_id, name
    QUALIFY row_number() OVER (PARTITION BY firm_id ORDER BY count(*) DESC, name) = 1
), adverts AS (
    SELECT firm_id, bool_or(availability = 'SOLD') AS sold, bool_or(availability = 'Available') AS available
    FROM listings JOIN members USING (dealer_id) LEFT JOIN cars USING (list_id)
    GROUP BY firm_id, list_id
), counts AS (
    SELECT firm_id, count(*) AS n_adverts, count(*) FILTER (sold) AS n_sold,
           count(*) FILTER (available AND NOT sold) AS n_available
    FROM adverts
    GROUP BY firm_id
)
SELECT dealer_id, firm_id, firm_name, count(*) OVER (PARTITION BY firm_id) AS n_dealers,
       coalesce(n_adverts, 0) AS n_adverts, coalesce(n_sold, 0) AS n_sold, coalesce(n_available, 0) AS n_available
FROM members LEFT JOIN firm_names USING (firm_id) LEFT JOIN counts USING (firm_id)
