-- The fields of each advert page that the refresh jobs report. Of Unicode's compatibility decomposition, this
-- knows single accents, no-break spaces and the trade mark sign.
-- uses: detail_tables
WITH inside AS (
    SELECT table_no, tag.*
    FROM detail_tables AS detail JOIN page_tags AS tag USING (fetch_id)
    WHERE table_no <= 2 AND tag.place BETWEEN detail.place AND detail.ends_at
), row_cells AS (
    SELECT td.*, tr.place AS row_place,
           lead(td.place) OVER (PARTITION BY fetch_id, table_no, tr.place ORDER BY td.place) AS next_place
    FROM inside AS tr JOIN inside AS td USING (fetch_id, table_no, table_depth)
    WHERE tr.name = 'tr' AND td.name = 'td' AND td.place BETWEEN tr.place AND tr.ends_at
), texts AS (
    SELECT fetch_id, element.place, string_agg(tag.following, '' ORDER BY tag.place) AS content
    FROM page_tags AS element JOIN page_tags AS tag USING (fetch_id)
    WHERE element.name IN ('a', 'div', 'td') AND tag.place >= element.place AND tag.place < element.ends_at
    GROUP BY ALL
), fields AS (
    SELECT own.fetch_id, row_place AS place, table_no || lower(translate(heading.content, ' .', '_')) AS field,
           if(table_no = 1, trim(regexp_replace(cell.content, '[\t\n\r]', ' ', 'g'), ' '), cell.content) AS content
    FROM row_cells AS own
    JOIN texts AS heading USING (fetch_id, place)
    JOIN texts AS cell ON cell.fetch_id = own.fetch_id AND cell.place = next_place
    WHERE list_contains(classes, if(table_no = 1, 'label', 'sellerlabel'))
    QUALIFY row_number() OVER (PARTITION BY own.fetch_id, table_no, row_place ORDER BY own.place) = 1
    UNION ALL
    SELECT fetch_id, place, 'title', content
    FROM page_tags JOIN texts USING (fetch_id, place) SEMI JOIN detail_tables USING (fetch_id)
    WHERE name = 'a' AND list_contains(classes, 'link_redbanner')
    UNION ALL
    SELECT fetch_id, place, 'dates', content
    FROM inside JOIN texts USING (fetch_id, place)
    WHERE table_no = 1 AND name = 'div' AND id = 'usedcar_postdate'
), stated AS (
    SELECT fetch_id, field, arg_min(content, place) AS cell
    FROM fields
    GROUP BY ALL
    HAVING field = 'title' OR cell NOT IN ('-', 'N.A.')
), facts AS (
    SELECT fetch_id, map(list(field), list(if(field NOT IN ('dates', '2company'), cell, array_to_string(list_transform(
               string_split(replace(translate(cell, chr(160) || chr(8239), '  '), '™', 'TM'), ''),
               lambda letter: if(unicode(letter) < 128, letter, coalesce(list_filter(
                   list_transform(range(768, 880), lambda mark: strip_accents(letter) || chr(mark::INTEGER)),
                   lambda parted: nfc_normalize(parted) = letter
               )[1], letter))
           ), '')))) AS fact
    FROM stated
    GROUP BY fetch_id
), dated AS (
    SELECT *, list_transform(
               [string_split(fact['dates'], ' ')[3], string_split(fact['dates'], ' ')[10],
                trim(regexp_extract(fact['1reg_date'], '^[^()]*'), ' ')],
               lambda written: try_strptime(regexp_extract(written, '^\d\d?-[A-Za-z]{3}-\d{4}$'), '%d-%b-%Y')::DATE
           ) AS dates
    FROM facts
)
SELECT fetch_id, url, fetched_at,
       trim(string_split(fact['2company'], '» ')[1], ' ') AS company,
       trim(regexp_replace(fact['title'], '\([^)]*\)', '', 'g'), ' ') AS model,
       fact['1availability'] AS availability,
       try_cast(regexp_replace(fact['1price'], '[^0-9.]', '', 'g') AS DOUBLE) AS price,
       try_cast(regexp_replace(fact['1mileage'], '(?s)[()].*|[^0-9.]', '', 'g') AS DOUBLE) AS mileage,
       dates[1] AS date_posted, dates[2] AS date_updated, dates[3] AS reg_date
FROM (SELECT DISTINCT fetch_id, url, fetched_at FROM raw_pages WHERE kind = 'advert') LEFT JOIN dated USING (fetch_id)
