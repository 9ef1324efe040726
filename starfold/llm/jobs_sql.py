"""Reference DuckDB SQL for the expected output of the corpus jobs. These queries are not designed to scale."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END
                  AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM originals
"""

EXACT_DUPLICATES = f"""
WITH folded AS (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS content FROM documents)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(content) AS text_sha256
FROM folded WINDOW equal AS (PARTITION BY content)
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text) AS shingle
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 3, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * common >= 85 * (a.size + b.size - common)
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, other_id FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, size
"""

_TERMS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

LICENCE_MENTIONS = f"""
WITH words AS (SELECT doc_id, {_TERMS_SQL} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM words),
ahead AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER next_four AS following
    FROM placed WINDOW next_four AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
),
phrases(phrase, label) AS (
    VALUES ('gnu general public license ', 'gpl'), ('apache license ', 'apache'), ('cc by ', 'cc-by'),
           ('mit license ', 'mit')
),
mentions AS (SELECT doc_id, place, label FROM ahead JOIN phrases ON starts_with(following, phrase))
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM words LEFT JOIN mentions USING (doc_id) GROUP BY ALL
"""

RANKED_DOCUMENTS = f"""
WITH frequencies AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest({_TERMS_SQL}) AS term FROM documents) GROUP BY ALL
),
lengths AS (SELECT doc_id, sum(tf) AS n FROM frequencies GROUP BY doc_id),
corpus AS (SELECT count(*) AS documents, sum(n) AS length FROM lengths),
norms AS (SELECT doc_id, 100 - 90 + 90 * n * documents // length AS m FROM lengths, corpus),
weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM frequencies, corpus GROUP BY term, documents
),
asked AS (SELECT DISTINCT item_id, unnest({_TERMS_SQL}) AS term FROM benchmark),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM asked JOIN frequencies USING (term) JOIN weights USING (term) JOIN norms USING (doc_id) GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
