-- Each saved count line is a candidate; the largest count per rating wins,
-- ties to the smallest word.
WITH parsed AS (
    SELECT substr(line, 1, strpos(line, chr(9)) - 1) AS k,
           regexp_replace(substr(line, strpos(line, chr(9)) + 1), '^\s+|\s+$', '', 'g') AS cnt
    FROM word_count_lines
    WHERE strpos(line, chr(9)) > 0
),
candidates AS (
    SELECT CAST(substr(k, 1, 1) AS INTEGER) AS star_rating,
           substr(k, 2) AS word,
           TRY_CAST(cnt AS BIGINT) AS word_count
    FROM parsed
    WHERE substr(k, 1, 1) IN ('1', '2', '3', '4', '5')
      AND substr(k, 2) <> ''
      AND regexp_full_match(cnt, '[+-]?[0-9]+')
),
valid AS (SELECT * FROM candidates WHERE word_count IS NOT NULL),
maxima AS (SELECT star_rating, max(word_count) AS word_count FROM valid GROUP BY star_rating)
SELECT v.star_rating, min(v.word) AS word, v.word_count
FROM valid v JOIN maxima m ON m.star_rating = v.star_rating AND m.word_count = v.word_count
GROUP BY v.star_rating, v.word_count
