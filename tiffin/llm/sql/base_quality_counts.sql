WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward AS three
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
    FROM (FROM windows WHERE three IS NOT NULL
          QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1)
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       (SELECT count(DISTINCT covered) FROM repeated WHERE doc_id = texts.doc_id) AS n_repeat_words,
       len(words) < 50 OR 100 * (SELECT count(DISTINCT covered) FROM repeated
                                 WHERE doc_id = texts.doc_id) > 50 * len(words) AS base_failed
FROM texts
