"""Straightforward DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

from casesift.llm.quality_rules import STOP_WORDS

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{_ASCII_UPPERCASE}', '{_ASCII_UPPERCASE.lower()}')"
)
_LOWERCASE_WORDS_SQL = f"regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN})"

RULE_VERDICTS_SQL = rf"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, {_WORD_PATTERN}) AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
        unnest([words[i] || ' ' || words[i + 1] || ' ' || words[i + 2] FOR i IN range(1, len(words) - 1)]) AS three
    FROM parts
),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) AS steps(step)
    GROUP BY doc_id
),
counts AS (
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        len([word FOR word IN words IF lower(word) IN {tuple(sorted(STOP_WORDS))}]) AS n_stop_words,
        len([line FOR line IN lines IF regexp_matches(line, '^\s*[-*•‣◦]\s')]) AS n_bullets,
        len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)\r?$')]) AS n_ellipses,
        greatest(n_words, 1) AS per_word, greatest(len(lines), 1) AS per_line
    FROM parts LEFT JOIN repeats USING (doc_id)
),
judged AS (
    SELECT *, concat_ws(',',
        if(n_words NOT BETWEEN 50 AND 100000, 'n_words', NULL),
        if(word_chars / per_word NOT BETWEEN 3 AND 10, 'mean_word_length', NULL),
        if(n_symbols / per_word > 0.1, 'symbol_ratio', NULL),
        if(n_stop_words / per_word < 0.05, 'stop_word_ratio', NULL),
        if(n_repeat_words / per_word > 0.5, 'repeat_word_ratio', NULL),
        if(n_dup_lines / per_line > 0.5, 'duplicate_line_ratio', NULL),
        if(n_bullets / per_line > 0.9, 'bullet_line_ratio', NULL),
        if(n_ellipses / per_line > 0.3, 'ellipsis_line_ratio', NULL)
    ) AS failed_rules FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND failed_rules = '' AS kept, failed_rules
FROM judged
"""

BACKOFF_SCORES_SQL = f"""
WITH split AS (SELECT doc_id, {_LOWERCASE_WORDS_SQL} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS one, unnest(range(len(words))) AS place FROM split),
grams AS (
    SELECT *, lag(one) OVER text || ' ' || one AS two, lag(one, 2) OVER text || ' ' || two AS three
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)
),
elsewhere AS (
    SELECT doc_id, place, count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS n0,
        count(one) OVER (PARTITION BY one) - count(one) OVER (PARTITION BY one, doc_id) AS n1,
        count(two) OVER (PARTITION BY two) - count(two) OVER (PARTITION BY two, doc_id) AS n2,
        count(three) OVER (PARTITION BY three) - count(three) OVER (PARTITION BY three, doc_id) AS n3
    FROM grams
),
scored AS (
    SELECT doc_id, sign(n1) + sign(n2) + sign(n3) AS matched,
        pow(0.4, least(place + 1, 3) - matched) * CASE matched
            WHEN 3 THEN n3 / lag(n2) OVER text WHEN 2 THEN n2 / lag(n1) OVER text
            ELSE greatest(n1, 1) / greatest(n0, 1) END AS score
    FROM elsewhere WINDOW text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, coalesce(sum(log10(score)), 0) AS log10_score,
    pow(10, -avg(log10(score))) AS perplexity,
    count(*) FILTER (matched = 0) AS n_unknown_words, count(*) FILTER (matched = 1) AS n_unigram_matches,
    count(*) FILTER (matched = 2) AS n_bigram_matches, count(*) FILTER (matched = 3) AS n_trigram_matches
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""

SIMILARITY_COMPONENTS_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_LOWERCASE_WORDS_SQL} AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text) AS shingle
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 4, 0)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM sized AS x JOIN sized AS y USING (shingle)
    GROUP BY a, b, x.size, y.size HAVING 100 * count(*) >= 85 * (x.size + y.size - count(*))
),
reach(doc_id, other) AS (SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reach.doc_id) AS n_shingles, min(other) AS component_id
FROM reach GROUP BY doc_id
"""

DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

TOP_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        regexp_extract_all(unnest(string_split_regex({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
windows AS (SELECT lang, unnest([words[i:i + 4] FOR i IN range(1, len(words) + 1)]) AS five FROM pieces),
counts AS MATERIALIZED (
    SELECT lang, array_to_string(five[1:size], ' ') AS phrase, size, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(five) + 1)) AS size FROM windows) GROUP BY ALL HAVING f >= 100
),
cuts AS (SELECT *, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS cut FROM counts),
scored AS (
    SELECT cuts.lang, cuts.phrase, cuts.size, cuts.f AS a, head.f AS l, rest.f AS r, n,
        (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score, cut
    FROM cuts JOIN totals ON totals.lang = cuts.lang
    JOIN counts AS head ON head.lang = cuts.lang AND head.phrase = array_to_string(words[1:cut], ' ')
    JOIN counts AS rest ON rest.lang = cuts.lang AND rest.phrase = array_to_string(words[cut + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, cut) = 1
),
standing AS (
    SELECT s.lang, s.phrase, a, l, r, n, score, cut,
        count(*) FILTER (longer.size = s.size + 1 AND ends_with(longer.phrase, ' ' || s.phrase)) AS left_extensions,
        count(*) FILTER (longer.size = s.size + 1 AND starts_with(longer.phrase, s.phrase || ' ')) AS right_extensions
    FROM scored AS s LEFT JOIN counts AS longer ON longer.lang = s.lang AND longer.size > s.size
        AND contains(' ' || longer.phrase || ' ', ' ' || s.phrase || ' ')
    GROUP BY s.lang, s.phrase, a, l, r, n, score, cut HAVING coalesce(max(longer.f), 0) < a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM standing QUALIFY rank <= 2000
"""
