"""DuckDB reference implementations of the reports in ``queries`` that can be expressed in SQL."""

EXACT_DUPLICATES_SQL = r"""
WITH spaced AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM spaced WINDOW equal AS (PARTITION BY text)"""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TERMS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_TERMS} AS words FROM documents),
items AS (SELECT item_id, {_TERMS} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS size,
        unnest([array_to_string(words[i:i + 9], ' ')
                FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
    FROM items WHERE len(words) > 0),
sized AS (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM docs),
runs AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - size + 1)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ')
                FOR i IN generate_series(1, len(words) - size + 1)]) AS phrase
    FROM sized),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
    FROM runs JOIN windows USING (phrase))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM docs LEFT JOIN hit_words USING (doc_id) GROUP BY doc_id"""

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3])
                FOR i IN generate_series(1, greatest(len(words) - 3, 1))]) AS shingle
    FROM docs WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id != b.doc_id GROUP BY ALL),
links AS (
    SELECT one, other FROM common JOIN sizes a ON one = a.doc_id JOIN sizes b ON other = b.doc_id
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL"""

WORD_OCCURRENCES_SQL = f"""
SELECT doc_id, unnest(regexp_extract_all({_LOWERED}, '[a-zÀ-ÿ]+')) AS word FROM documents"""

# Reads from an ``occurrences`` table. Two words are neighbors if they are equal after deleting a
# character from one of them, or the character at the same position from both.
VARIANT_GROUPS_SQL = """
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 5 GROUP BY 1 HAVING n >= 3),
deletions AS (
    SELECT word, place, word[:place - 1] || word[place + 1:] AS rest
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS place FROM words)),
near AS (
    SELECT a.word, b.word AS other
    FROM deletions a JOIN deletions b USING (place, rest) WHERE a.word != b.word
    UNION SELECT word, rest FROM deletions
    UNION SELECT rest, word FROM deletions),
best AS (
    SELECT near.word, count(*) AS n_near, max(n) AS best_n,
        first(other ORDER BY n DESC, other) AS best
    FROM near JOIN words ON other = words.word GROUP BY ALL),
forms AS (
    SELECT word, if(best_n >= 2 * n, best, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
        if(best_n >= 2 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)),
roots AS (
    SELECT word, word AS root FROM forms WHERE form IS NULL
    UNION ALL SELECT forms.word, root FROM forms JOIN roots ON form = roots.word)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)"""

SPELLING_VARIANTS_SQL = (
    f"WITH occurrences AS ({WORD_OCCURRENCES_SQL}) FROM ({VARIANT_GROUPS_SQL})"
)

COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
              unnest(regexp_split_to_array({_LOWERED}, '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
runs AS (
    SELECT lang,
        unnest([words[i:i + size - 1] FOR i IN generate_series(1, len(words) - size + 1)]) AS run
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS size FROM pieces)),
frequent AS (SELECT lang, run, count(*) AS f FROM runs GROUP BY ALL HAVING f >= 30),
inner_runs AS (
    SELECT lang, f AS longer,
        unnest([run[i:i + size - 1] FOR i IN generate_series(1, len(run) - size + 1)]) AS run
    FROM (SELECT *, unnest(range(2, len(run))) AS size FROM frequent)),
absorbed AS (
    SELECT lang, run FROM frequent JOIN inner_runs USING (lang, run) WHERE 100 * longer >= 80 * f),
cuts AS (
    SELECT *, unnest(range(1, len(run))) AS k FROM frequent ANTI JOIN absorbed USING (lang, run)),
weakest AS (
    SELECT cuts.lang, array_to_string(cuts.run, ' ') AS phrase, cuts.f AS a, head.f AS l,
        tail.f AS r, (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
    FROM cuts
    JOIN frequent head ON head.lang = cuts.lang AND head.run = cuts.run[:k]
    JOIN frequent tail ON tail.lang = cuts.lang AND tail.run = cuts.run[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.run ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest JOIN totals USING (lang) QUALIFY rank <= 2000"""

# Brute-force comparison of all pairs, so it also finds the links that the forest misses.
EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE sound AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x != 0]) > 0),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM sound a JOIN sound b ON len(a.vector) = len(b.vector) AND a.vec_id != b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.95),
reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION SELECT vec_id, other FROM reach JOIN links ON reached = one)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
    min(reached) AS component_id, vec_id = component_id AS kept
FROM reach GROUP BY vec_id"""
