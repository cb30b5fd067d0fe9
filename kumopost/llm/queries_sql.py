"""DuckDB SQL reference queries giving the expected output of some of the corpus jobs."""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
records AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
           CASE WHEN strlen(payload) >= 100
                THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id) END AS first_id
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN first_id IS NULL THEN 'response' ELSE 'revisit' END AS record_type, first_id AS refers_to
FROM records"""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

PAGE_VERDICTS = f"""
WITH rules(host, path, verdict) AS (VALUES
    ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
urls AS (
    SELECT page_id, {_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1"""

_WORDS = rf"""regexp_extract_all({_LOWER.format("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words, least(len(words), 10) AS n FROM benchmark),
texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
item_windows AS (
    SELECT item_id, unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM items WHERE n > 0),
text_windows AS (
    SELECT doc_id, n, unnest(range(1, len(words) - n + 2)) AS start,
           unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT n FROM items WHERE n > 0)),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + n)) AS word
    FROM text_windows JOIN item_windows USING (phrase)),
found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS ids
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(ids, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)"""

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array({_LOWER.format("coalesce(text, '')")}, '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents),
worded AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
occurrences AS (
    SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
    FROM worded, range(1, 4) sizes(size)),
counts AS (SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL),
candidates AS (SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 10),
around AS (SELECT lang, unnest([words[1:2], words[2:3]]) AS words, a FROM candidates WHERE len(words) = 3),
cuts AS (
    SELECT lang, words, a, unnest(range(1, len(words))) AS k FROM candidates c
    WHERE NOT EXISTS (FROM around o WHERE o.lang = c.lang AND o.words = c.words AND 100 * o.a >= 50 * c.a)),
scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, x.f AS l, y.f AS r,
           (1000000::HUGEINT * a * a // (x.f::HUGEINT * y.f))::BIGINT AS score
    FROM cuts c JOIN counts x ON x.lang = c.lang AND x.words = c.words[:k]
                JOIN counts y ON y.lang = c.lang AND y.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM worded GROUP BY lang)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang) QUALIFY rank <= 2000"""

# This query finds every link, whereas the job may miss 1% of those right at the similarity threshold.
NEAR_DUPLICATE_EMBEDDINGS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0),
links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) END >= 0.93),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT r.vec_id, l.other FROM reached r JOIN links l ON l.vec_id = r.other)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id"""

_ASSIGNMENT = """
assigned{0} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance
    FROM components JOIN centroids{0} USING (pos) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1)"""

_MEANS = """
centroids{1} AS MATERIALIZED (
    SELECT cluster, pos, coalesce((total - (total % n + n) % n) // n, c)::BIGINT AS c
    FROM centroids{0} LEFT JOIN (
        SELECT cluster, pos, sum(x) AS total, count(*) AS n FROM components JOIN assigned{0} USING (vec_id) GROUP BY ALL
    ) USING (cluster, pos))"""

EMBEDDING_CLUSTERS = f"""
WITH kept AS (FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
components AS MATERIALIZED (
    SELECT vec_id, unnest(range(64)) AS pos, floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS x FROM kept),
seeds AS (SELECT vec_id, (row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1)::INTEGER AS cluster FROM kept),
centroids0 AS (SELECT cluster, pos, x AS c FROM seeds JOIN components USING (vec_id) WHERE cluster < 8),
{",".join(f"{_ASSIGNMENT},{_MEANS}".format(step, step + 1) for step in range(10))},{_ASSIGNMENT.format(10)},
digests AS (SELECT cluster, sha256(string_agg(c, ',' ORDER BY pos)) AS centroid_sha256 FROM centroids10 GROUP BY ALL)
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM assigned10 JOIN digests USING (cluster)"""
