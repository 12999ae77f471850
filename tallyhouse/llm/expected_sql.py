"""Reference DuckDB SQL for the expected results of some queries over a corpus folder's tables."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

REPEATED_PASSAGES = f"""
    WITH words AS (
        SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place, len(w) AS n
        FROM (SELECT doc_id, {_WORDS_EXPR} AS w FROM documents)),
    windows AS (
        SELECT *, md5(string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) passage
        FROM words),
    starts AS (
        SELECT *, place + 49 <= n AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
        FROM windows),
    covered AS (
        SELECT *, bool_or(repeats) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS gone
        FROM starts)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

EMBEDDING_NEIGHBOURS = """
    WITH usable AS (
        SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
            AND len([x FOR x IN embedding IF x != 0]) > 0),
    scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v) AS score
        FROM usable q JOIN usable c ON len(q.v) = len(c.v) AND q.vec_id != c.vec_id
        WHERE q.vec_id % 20 = 0)
    SELECT query_id,
        row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
        vec_id, score
    FROM scored QUALIFY rank <= 20"""

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TERMS_EXPR = rf"""unnest(regexp_extract_all(translate(text, '{_ASCII_UPPERCASE}', '{_ASCII_UPPERCASE.lower()}'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"""

BENCHMARK_MATCHES = f"""
    WITH counted AS (
        SELECT doc_id, term, count(*) AS tf
        FROM (SELECT doc_id, {_TERMS_EXPR} AS term FROM documents) GROUP BY ALL),
    corpus AS (SELECT count(DISTINCT doc_id) AS docs, sum(tf) AS length FROM counted),
    postings AS (
        SELECT *, count(*) OVER (PARTITION BY term) AS df,
            75 + (25 * sum(tf) OVER (PARTITION BY doc_id) * docs) // length AS norm
        FROM counted, corpus),
    scored AS (
        SELECT item_id, doc_id, sum(floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::BIGINT
            * ((1000000000 * tf) // (1000 * tf + 12 * norm)))::BIGINT AS score
        FROM (SELECT item_id, {_TERMS_EXPR} AS term FROM benchmark) JOIN postings USING (term)
        GROUP BY ALL)
    SELECT item_id,
        row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
        doc_id, score
    FROM scored WHERE score > 0 QUALIFY rank <= 20"""
