-- The confirmed sales, each with the number of stored rows that it changes.
-- uses: confirmed_sales
SELECT sale.*, count(*) AS n_rows FROM confirmed_sales AS sale JOIN cars USING (list_id) GROUP BY ALL
