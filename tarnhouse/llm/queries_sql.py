"""DuckDB reference SQL for the corpus queries, covering the columns that SQL can express. Assumes ids are unique."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORDS_SQL = rf"SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents"

# Requires a "held_out" table of the ids excluded from training.
UNIGRAM_BASELINE = f"""
    WITH tokens AS (SELECT doc_id, unnest(list_append(words, ' ')) AS token FROM ({_WORDS_SQL})),
    counts AS (SELECT token, count(*) AS c FROM tokens ANTI JOIN held_out USING (doc_id) GROUP BY token),
    totals AS (SELECT CAST(sum(c) AS BIGINT) AS n, count(*) AS v FROM counts)
    SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
           sum(log10((coalesce(c, 0) + 0.1) / (n + 0.1 * (v + 1)))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals
    GROUP BY doc_id, n"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE sets AS (
        SELECT doc_id,
               list_distinct([array_to_string(words[i:i + 2], ' ')
                              FOR i IN generate_series(1, greatest(len(words) - 2, least(len(words), 1)))]) AS shingles
        FROM ({_WORDS_SQL})),
    members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS (
        SELECT a.doc_id, b.doc_id AS other
        FROM members AS a JOIN members AS b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
    reach(doc_id, other) AS (
        SELECT doc_id, doc_id FROM sets
        UNION
        SELECT reach.doc_id, links.other FROM reach JOIN links ON links.doc_id = reach.other)
    SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
    FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)"""

LICENCE_NAME_MENTIONS = rf"""
    WITH files AS (
        SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents),
    places AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM files),
    mentions AS (
        SELECT doc_id, place,
               CASE WHEN word IN ('mit', 'apache') AND lead(word) OVER text = 'license' THEN word
                    WHEN [word, lead(word) OVER text, lead(word, 2) OVER text] = ['general', 'public', 'license']
                    THEN 'gpl' END AS label
        FROM places WINDOW text AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY label IS NOT NULL)
    SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
           coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM files LEFT JOIN mentions USING (doc_id)
    GROUP BY doc_id, n_words"""

EXACT_DUPLICATE_GROUPS = r"""
    SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
           sha256(spaced) AS text_sha256
    FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS spaced FROM documents)
    WINDOW same AS (PARTITION BY spaced)"""

NEAREST_EMBEDDINGS = """
    WITH vectors AS (
        SELECT vec_id, [floor(1024 * CAST(x AS DOUBLE)) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    products AS (
        SELECT q.vec_id AS query_id, c.vec_id, CAST(list_inner_product(q.vector, c.vector) AS BIGINT) AS score
        FROM vectors AS q JOIN vectors AS c ON c.vec_id <> q.vec_id
        WHERE q.vec_id % 100 = 0)
    SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
           vec_id, score
    FROM products
    QUALIFY rank <= 10"""
