-- Each document's counts and the rules that it breaks under the default thresholds, for DuckDB.
WITH cut AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM cut
), windows AS (
    SELECT row_no, place, word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward AS three
    FROM placed WINDOW onward AS (PARTITION BY row_no ORDER BY place)
), repeats AS (
    SELECT row_no, count(DISTINCT place + step) AS covered
    FROM (SELECT * FROM windows QUALIFY count(three) OVER (PARTITION BY row_no, three) > 1), range(3) steps(step)
    GROUP BY row_no
), stops AS (
    SELECT row_no, count(*) AS found FROM placed
    WHERE list_contains(string_split(
        'the of and to a in is that it for was with as on be by at this from are have ' ||
        'le la les de des du un une et en est que qui dans pour pas sur au avec ' ||
        'der die das und den dem zu von mit ist nicht ein eine für auf im sich ' ||
        'el los las del y por con no se su para una es lo', ' '), lower(word))
    GROUP BY row_no
), counted AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(whole, '\p{Lu}')) AS n_capitals,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           len([line FOR line IN lines IF regexp_matches(line, '^\s*[-*•‣◦]\s')]) AS n_bullet_lines,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')]) AS n_ellipsis_lines,
           coalesce(covered, 0) AS n_repeat_words, coalesce(found, 0) AS n_stop_words
    FROM cut LEFT JOIN repeats USING (row_no) LEFT JOIN stops USING (row_no)
), judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 50, 'too_short', NULL),
        if(2 * n_repeat_words > n_words, 'repeated_words', NULL),
        if(word_chars NOT BETWEEN 2 * n_words AND 12 * n_words, 'word_length', NULL),
        if(10 * n_symbols > n_words, 'symbols', NULL),
        if(10 * n_capitals > 4 * word_chars, 'capitals', NULL),
        if(50 * n_stop_words < n_words, 'stop_words', NULL),
        if(10 * n_dup_lines > 4 * n_lines, 'duplicate_lines', NULL),
        if(10 * n_bullet_lines > 9 * n_lines, 'bullet_lines', NULL),
        if(10 * n_ellipsis_lines > 3 * n_lines, 'ellipsis_lines', NULL)) AS reasons
    FROM counted
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed, reasons = '' AS kept, reasons
FROM judged
