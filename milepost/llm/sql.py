"""DuckDB reference SQL for the counts in two of the corpus queries, used by the tests to verify their results."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

SOURCE_SIZES_SQL = f"""
    SELECT doc_id, size, sum(size) OVER (PARTITION BY source)::BIGINT AS source_size
    FROM (SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents)"""

TEXT_COUNTS_SQL = rf"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_SQL} AS words FROM documents),
    places AS (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n FROM split),
    windows AS (
        SELECT doc_id, place, n, string_agg(word, ' ') OVER onwards AS eight
        FROM places WINDOW onwards AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)),
    repeated AS (
        SELECT doc_id, place FROM windows WHERE place + 8 <= n QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
        FROM repeated, range(8) steps(step) GROUP BY doc_id),
    lines AS (
        SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines
        FROM (SELECT doc_id, unnest(string_split(whole, chr(10))) AS line FROM split)
        WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           coalesce(lines.n_dup_lines, 0) AS n_dup_lines, coalesce(covered.n_repeat_words, 0) AS n_repeat_words,
           len(words) < 20 OR 100 * coalesce(covered.n_repeat_words, 0) > 30 * len(words) AS base_failed
    FROM split LEFT JOIN covered USING (doc_id) LEFT JOIN lines USING (doc_id)"""
