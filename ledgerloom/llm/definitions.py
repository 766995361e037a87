"""Reference SQL for some of the queries, in DuckDB's dialect over views named after the tables.

The SQL favours clarity over scalability, and assumes that ids are unique and all vectors have the same dimension.
"""

from ledgerloom.llm.stop_words import STOP_WORDS, STOP_WORDS_BY_LANGUAGE

_STOP_WORD_VARIANTS = tuple(sorted({*STOP_WORDS, *map(str.capitalize, STOP_WORDS)}))
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}\p{Tibetan}]"
)

DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE
texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([words[start:start + 4] FOR start IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts
    WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS origin, b.doc_id AS target
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, target FROM reachable JOIN links ON other = origin
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
"""

RULE_VERDICTS_SQL = rf"""
WITH
parts AS (
    SELECT doc_id, lang, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
           unnest([words[place:place + 7] FOR place IN range(1, len(words) - 6)]) AS passage
    FROM parts
),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1), range(8) AS steps(step)
    GROUP BY doc_id
),
measures AS (
    SELECT doc_id, whole, words, lines,
           len(words) AS n_words,
           (lang IS NULL OR lang IN {tuple(STOP_WORDS_BY_LANGUAGE)})
               AND len(regexp_extract_all(whole, '[^\P{{L}}\p{{Latin}}]')) <= length(whole) / 4 AS is_listed,
           len(regexp_extract_all(whole, '{_UNSPACED_SCRIPT_PATTERN}')) <= length(whole) / 4 AS is_spaced,
           length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM parts LEFT JOIN repeats USING (doc_id)
),
verdicts AS (
    SELECT *, concat_ws(',',
        if(n_words < 20, 'too_short', NULL),
        if(n_repeat_words > 0.3 * n_words, 'repeated_passages', NULL),
        if(is_spaced AND word_chars NOT BETWEEN 2 * n_words AND 12 * n_words, 'word_length', NULL),
        if(n_symbols > 0.1 * n_words, 'symbols', NULL),
        if(len(regexp_extract_all(whole, '\p{{Lu}}')) > 0.5 * word_chars, 'capitals', NULL),
        if(is_listed AND len([word FOR word IN words IF word IN {_STOP_WORD_VARIANTS}]) < 0.02 * n_words,
           'few_stop_words', NULL),
        if(len([1 FOR pair IN list_zip(words, words[2:]) IF pair[1] = pair[2]]) > 0.3 * n_words, 'stutter', NULL),
        if(n_dup_lines > 0.5 * len(lines), 'repeated_lines', NULL),
        if(len([1 FOR line IN lines IF regexp_matches(line, '^\s*[-*•‣◦]\s')]) > 0.9 * len(lines),
           'bullet_lines', NULL),
        if(len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)\s*$')]) > 0.3 * len(lines),
           'ellipsis_lines', NULL)
    ) AS broken_rules
    FROM measures
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed, broken_rules = '' AS kept, broken_rules
FROM verdicts
"""

_VALID_VECTORS_SQL = "SELECT * FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)"

HARD_NEGATIVES_SQL = f"""
WITH
vectors AS (SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS components FROM ({_VALID_VECTORS_SQL})),
scores AS (
    SELECT a.vec_id AS anchor_id, b.vec_id AS other_id, a.label = b.label AS is_alike,
           list_inner_product(a.components, b.components)::BIGINT AS score
    FROM vectors a JOIN vectors b ON a.vec_id % 100 = 0 AND a.vec_id != b.vec_id
),
positives AS (
    SELECT * FROM scores WHERE is_alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, other_id) <= 5
)
SELECT anchor_id, p.other_id AS positive_id,
       row_number() OVER (PARTITION BY anchor_id, p.other_id ORDER BY n.score DESC, n.other_id)::INT AS rank,
       n.other_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.is_alike AND 100 * n.score BETWEEN 30 * p.score AND 90 * p.score
QUALIFY rank <= 10
"""

_ASSIGNMENT_STEP_SQL = """
assigned_{0} AS MATERIALIZED (
    SELECT vec_id, part, entry, sum((x - centre) * (x - centre))::BIGINT AS error
    FROM components JOIN books_{0} USING (part, place)
    GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY error, entry) = 1
)"""
_UPDATE_STEP_SQL = """
books_{1} AS MATERIALIZED (
    SELECT part, entry, place, coalesce(mean, centre) AS centre
    FROM books_{0} LEFT JOIN (
        SELECT part, entry, place, floor(sum(x) / count(*))::BIGINT AS mean
        FROM components JOIN assigned_{0} USING (vec_id, part)
        GROUP BY ALL
    ) USING (part, entry, place)
)"""

COMPRESSED_VECTORS_SQL = f"""
WITH
vectors AS ({_VALID_VECTORS_SQL}),
components AS MATERIALIZED (
    SELECT vec_id, place, place * 8 // width AS part, floor(4096 * x::DOUBLE)::BIGINT AS x
    FROM (SELECT vec_id, len(embedding) AS width, unnest(range(width)) AS place, unnest(embedding) AS x FROM vectors)
),
books_0 AS (
    SELECT part, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, place, x AS centre FROM components QUALIFY entry < 16
),
{"".join(f"{_ASSIGNMENT_STEP_SQL},{_UPDATE_STEP_SQL},".format(iteration, iteration + 1) for iteration in range(6))}
{_ASSIGNMENT_STEP_SQL.format(6)},
coded AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(error)::BIGINT AS error
    FROM assigned_6
    GROUP BY vec_id
)
SELECT vec_id, code, error, sum(error) OVER (PARTITION BY label)::BIGINT AS label_error,
       (SELECT sha256(string_agg(centre, ',' ORDER BY part, entry, place)) FROM books_6) AS codebooks_sha256
FROM coded JOIN vectors USING (vec_id)
"""
