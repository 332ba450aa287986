"""DuckDB reference queries for the corpus report outputs that do not depend on a learned model.

The queries favour simplicity over scalability. Tests compare the operators' results against them.
"""

SECRET_COUNTS_SQL = r"""
SELECT doc_id,
    len(list_filter(regexp_extract_all(text,
        '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2
    ), lambda hit: length(hit) >= 6)) AS n_assign,
    len(list_filter(regexp_extract_all(text, 'AKIA[A-Z0-9]+'), lambda hit: length(hit) >= 20))
        AS n_access,
    len(list_filter(regexp_extract_all(text, '[0-9a-f]+'), lambda hit: length(hit) >= 24)) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
"""

FITTING_RULES_SQL = r"""
WITH rules(domain, prefix) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'),
        ('net', '/fr/')
), urls AS (
    SELECT page_id,
        lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1)) AS host,
        regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages
)
SELECT *, (
    SELECT arg_max(domain || prefix, length(domain || prefix)) FROM rules
    WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
) AS rule
FROM urls
"""

QUALITY_COUNTS_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, text,
        regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(text, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]'))
            AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM placed WINDOW w AS (PARTITION BY row_no ORDER BY place)
), repeats AS (
    SELECT row_no, place FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, three) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place + step) AS n FROM repeats, range(3) steps(step) GROUP BY 1
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row_no)
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest,
        payload_bytes >= 1000 AND page_id IS DISTINCT FROM latest AS revisits
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
    if(revisits, latest, NULL) AS refers_to, NULL::VARCHAR AS error
FROM payloads
"""

DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 4, 1)), lambda i: array_to_string(words[i + 1:i + 5], ' ')
    )) AS shingles
    FROM split WHERE len(words) > 0
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reach.doc_id, partner FROM reach JOIN links ON other = links.doc_id
)
SELECT doc_id, min(other) AS class_id,
    (SELECT count(*) FROM links WHERE links.doc_id = reach.doc_id) AS n_links
FROM reach GROUP BY doc_id
"""

WORD_MODEL_SCORES_SQL = r"""
WITH folds AS (
    SELECT doc_id, text, xor(list_reduce(
        list_transform(string_split(doc_id::VARCHAR, ''), lambda digit: ascii(digit)::BIGINT),
        lambda crc, byte: list_reduce(
            range(8), lambda c, step: xor(c >> 1, (c & 1) * 3988292384), xor(crc, byte)
        ), 4294967295
    ), 4294967295) % 7 = 2 AS held_out
    FROM documents
), tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ), '')) AS token
    FROM folds
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS train_tokens, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (train_tokens + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""

RANKED_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT 'item', item_id, text FROM benchmark
), counts AS MATERIALIZED (
    SELECT *, count(*) AS tf FROM (
        SELECT kind, id, row_no, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM (SELECT *, row_number() OVER () AS row_no FROM texts)
    ) GROUP BY ALL
), postings AS (
    SELECT *, sum(tf) OVER (PARTITION BY row_no) AS n, count(*) OVER (PARTITION BY term) AS df,
        count(DISTINCT row_no) OVER () AS n_documents, sum(tf) OVER () AS n_terms
    FROM counts WHERE kind = 'document'
), scores AS (
    SELECT item.row_no, item.id AS item_id, doc.id AS doc_id, sum(
        floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT * (
            (1000000000 * doc.tf) // (1000 * doc.tf + 20 * (50 + (50 * n * n_documents) // n_terms))
        )
    )::BIGINT AS score
    FROM counts AS item JOIN postings AS doc USING (term)
    WHERE item.kind = 'item'
    GROUP BY item.row_no, item.id, doc.row_no, doc.id
)
SELECT item_id, row_number() OVER (PARTITION BY row_no ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""

# The nearest-neighbour search is approximate, so tests measure its recall against this query.
EXACT_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.v, other.v) AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 20
"""
