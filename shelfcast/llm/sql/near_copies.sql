-- uses: document_texts
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words FROM document_texts
), shingles AS (
    SELECT doc_id, unnest(words[:-2]) || ' ' || unnest(words[2:]) AS shingle
    FROM worded WHERE len(words) > 1
    UNION SELECT doc_id, words[1] FROM worded WHERE len(words) = 1
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles
), links AS (
    SELECT x.doc_id AS a, y.doc_id AS b
    FROM sized x JOIN sized y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
    GROUP BY x.doc_id, y.doc_id, x.n, y.n HAVING 100 * count(*) >= 80 * (x.n + y.n - count(*))
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM worded
    UNION SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = r.doc_id) AS n_shingles,
    min(other) AS component_id, doc_id = component_id AS kept
FROM reach r GROUP BY doc_id
