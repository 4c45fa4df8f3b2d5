"""DuckDB SQL equivalents of the corpus reports that can be expressed in SQL."""

BENCHMARK_CONTAMINATION = r"""
    WITH texts AS (
        SELECT is_item, id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, * FROM benchmark)),
    lengths AS (SELECT DISTINCT least(len(words), 10) AS n FROM texts WHERE is_item AND len(words) > 0),
    windows AS (
        SELECT is_item, id, n, unnest(range(len(words) - n + 1)) AS start,
            unnest([array_to_string(words[s + 1 : s + n], ' ') FOR s IN range(len(words) - n + 1)]) AS phrase
        FROM texts, lengths),
    hits AS (
        SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.n)) AS place
        FROM windows d JOIN windows i USING (phrase) WHERE i.is_item AND NOT d.is_item),
    totals AS (
        SELECT id, count(DISTINCT place) AS hit, list_sort(list(DISTINCT item)) AS items FROM hits GROUP BY id)
    SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
        sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hit IS NOT NULL AS contaminated
    FROM texts LEFT JOIN totals USING (id) WHERE NOT is_item"""

NEAR_DUPLICATES = r"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    sets AS MATERIALIZED (
        SELECT doc_id, if(len(words) < 2, words,
            list_distinct([words[s] || ' ' || words[s + 1] FOR s IN range(1, len(words))])) AS shingles
        FROM texts),
    members AS MATERIALIZED (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other FROM members a JOIN members b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS origin FROM documents
        UNION SELECT other, origin FROM reached JOIN links USING (doc_id))
    SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
    FROM sets JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)"""

PHRASE_COLLOCATIONS = r"""
    WITH pieces AS MATERIALIZED (
        SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')),
            '[^\x20\x09]+') AS words
        FROM documents),
    counts AS MATERIALIZED (
        SELECT lang, gram, count(*) AS f FROM (
            SELECT lang, unnest([words[s : s + k - 1] FOR s IN range(1, len(words) - k + 2)]) AS gram
            FROM pieces, range(1, 4) lengths(k))
        GROUP BY ALL HAVING f >= 10),
    cuts AS (
        SELECT c.lang, c.gram, c.f AS a, x.f AS l, y.f AS r,
            ((1000000 * a::HUGEINT * a) // (l::HUGEINT * r))::BIGINT AS score
        FROM (SELECT *, unnest(range(1, len(gram))) AS k FROM counts) c
        JOIN counts x ON x.lang = c.lang AND x.gram = c.gram[: k]
        JOIN counts y ON y.lang = c.lang AND y.gram = c.gram[k + 1 :]
        QUALIFY row_number() OVER (PARTITION BY c.lang, c.gram ORDER BY score, k) = 1),
    holders AS (SELECT lang, unnest([gram[1:2], gram[2:3]]) AS gram, f FROM counts WHERE len(gram) = 3),
    kept AS (
        SELECT *, array_to_string(gram, ' ') AS phrase FROM cuts c
        WHERE NOT EXISTS (FROM holders h WHERE h.lang = c.lang AND h.gram = c.gram AND 100 * h.f >= 50 * c.a))
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
        phrase, a, l, r, n, score
    FROM kept JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
    QUALIFY rank <= 2000"""
