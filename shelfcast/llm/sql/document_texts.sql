-- Every text, never null, also with A to Z lower-cased.
SELECT doc_id, source, coalesce(text, '') AS text,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS lowered
FROM documents
