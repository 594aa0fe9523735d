-- Words under a window of 35 words that starts in more than one place, and the digest of the rest.
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 33)) AS first,
           unnest([md5(array_to_string(words[i:i + 34], ' ')) FOR i IN range(1, len(words) - 33)]) AS content
    FROM split
), repeated AS (
    SELECT doc_id, first FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(first, first + 35)) AS place FROM repeated
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept.text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
