-- Each document's words, symbols, repeated lines and repeated n-grams, and whether these keep within the limits.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
               AS lines
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, n, place AS start, string_agg(word, ' ') OVER ahead AS phrase
    FROM placed, range(5, 11) sizes(n)
    WINDOW ahead AS (PARTITION BY doc_id, n ORDER BY place ROWS BETWEEN CURRENT ROW AND n - 1 FOLLOWING)
    QUALIFY place + n - 1 <= total
), covered AS (
    SELECT DISTINCT doc_id, n, unnest(range(start, start + n)) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
), repeats AS (
    SELECT doc_id, map(list(n), list(chars)) AS chars, max(repeated) FILTER (n = 5) AS repeated
    FROM (
        SELECT doc_id, n, count(*) AS repeated, sum(length(word))::BIGINT AS chars
        FROM placed JOIN covered USING (doc_id, place)
        GROUP BY ALL
    )
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed, len(lines) AS n_lines,
           regexp_replace(coalesce(array_to_string(list_distinct(lines), ''), ''), '[\x20\x09-\x0D]', '', 'g') AS once,
           [coalesce(chars[n], 0) FOR n IN range(5, 11)] AS grams
    FROM texts LEFT JOIN repeats USING (doc_id)
)
SELECT * EXCLUDE (n_lines, once, grams),
       NOT base_failed AND 10 * n_dup_lines <= 3 * n_lines AND 5 * (word_chars - length(once)) <= word_chars
           AND list_bool_and([100 * grams[step] <= (16 - step) * word_chars FOR step IN range(1, 7)]) AS kept,
       word_chars - length(once) AS dup_line_chars,
       grams[1] AS dup_5gram_chars, grams[2] AS dup_6gram_chars, grams[3] AS dup_7gram_chars,
       grams[4] AS dup_8gram_chars, grams[5] AS dup_9gram_chars, grams[6] AS dup_10gram_chars
FROM measured
