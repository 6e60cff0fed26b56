-- Every store name as stored, upper-cased, and title-cased.
SELECT id, market, name, upper(name) AS upper_name,
       CASE WHEN name IS NULL THEN NULL ELSE array_to_string(list_transform(
           regexp_extract_all(trim(name), '(\p{L}+|\P{L}+)'),
           lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') END
           AS title_name
FROM pos_config
