-- Every tag of every page, with its attributes, the text that follows it and the place where its element ends.
-- Only the common character codes, and the named references listed here, are decoded.
WITH cut AS (
    SELECT DISTINCT fetch_id,
           regexp_extract_all(
               html,
               '(?is)<!--.*?(?:-->|$)|<script[\s/>].*?(?:</script\s*>|$)|<style[\s/>].*?(?:</style\s*>|$)'
               || '|<[a-z/!?](?:[^>=]|=\s*(?:"[^"]*"|''[^'']*'')?)*>|[^<]+|<'
           ) AS pieces
    FROM raw_pages
), pieces AS (
    SELECT fetch_id, number, piece, regexp_matches(piece, '^<[A-Za-z/!?]') AS is_tag,
           count(*) FILTER (is_tag) OVER (PARTITION BY fetch_id ORDER BY number) AS place
    FROM (SELECT fetch_id, generate_subscripts(pieces, 1) AS number, unnest(pieces) AS piece FROM cut)
), tags AS (
    SELECT fetch_id, place, any_value(piece) FILTER (is_tag) AS tag,
           coalesce(string_agg(piece, '' ORDER BY number) FILTER (NOT is_tag), '') AS following
    FROM pieces
    GROUP BY ALL
), parsed AS (
    SELECT fetch_id, place, starts_with(tag, '</') AS closes, lower(regexp_extract(tag, '^</?([^\s/>]+)', 1)) AS name,
           regexp_extract_all(tag, '[^\s/>=]+\s*=\s*(?:"[^"]*"|''[^'']*''|[^\s>]*)') AS written,
           ['>'] || list_transform(written, lambda one: lower(regexp_extract(one, '^[^\s=]+'))) AS names,
           [following] || list_transform(written, lambda one: trim(regexp_extract(one, '(?s)=\s*(.*)', 1), '"''')) AS raw
    FROM tags
), decoded AS (
    SELECT *,
           sum(if(closes, -1, 1)) OVER (PARTITION BY fetch_id, name ORDER BY place) + closes::INTEGER AS depth,
           sum(if(name = 'table', if(closes, -1, 1), 0)) OVER (PARTITION BY fetch_id ORDER BY place) AS table_depth,
           list_transform(raw, lambda one: coalesce(array_to_string(list_transform(
               regexp_extract_all(one, '&#[0-9]{1,4};?|&#x(?:1F)?[0-9A-Fa-f]{1,3};|&nbsp;?|&[A-Za-z]+;|[^&]+|&'),
               lambda part: coalesce(
                   chr(try_cast(if(part LIKE '&#%', '0' || trim(part, '&#;'), NULL) AS INTEGER)),
                   MAP {'&amp': '&', '&AMP': '&', '&apos': '''', '&eacute': 'é', '&gt': '>', '&lpar': '(', '&lt': '<',
                        '&nbsp': chr(160), '&quest': '?', '&quot': '"', '&raquo': '»', '&rpar': ')'}[rtrim(part, ';')],
                   part
               )
           ), ''), '')) AS texts
    FROM parsed
)
SELECT fetch_id, place, if(closes, '/', '') || name AS name, table_depth, texts[1] AS following,
       lead(place, 1, 2147483647) OVER (PARTITION BY fetch_id, decoded.name, depth ORDER BY place) AS ends_at,
       texts[list_position(names, 'id')] AS id,
       texts[list_position(names, 'href')] AS href,
       regexp_split_to_array(texts[list_position(names, 'class')], '\s+') AS classes,
       texts[list_position(names, 'cellspacing')] AS cellspacing,
       texts[list_position(names, 'cellpadding')] AS cellpadding,
       texts[list_position(names, 'width')] AS width
FROM decoded
