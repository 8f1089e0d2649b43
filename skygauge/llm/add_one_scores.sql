WITH tokens AS (
    SELECT doc_id, coalesce(crc % 7 = 2, false) AS held_out, unnest(list_append(
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'),
        ' ')) AS token
    FROM (
        -- The CRC-32 of the id's digits, bit by bit.
        SELECT *, xor(4294967295, list_reduce(
            [(ascii((doc_id::VARCHAR)[n // 8 + 1]) >> (n % 8)) & 1
                FOR n IN range(8 * len(doc_id::VARCHAR))],
            lambda state, b: xor(state >> 1, 3988292384 * xor(state & 1, b)), 4294967295)) AS crc
        FROM documents
    )
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
scored AS (
    SELECT doc_id, held_out, c,
        (SELECT coalesce(sum(c), 0) FROM counts) AS n, (SELECT count(*) FROM counts) AS v
    FROM tokens LEFT JOIN counts USING (token)
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n::BIGINT AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM scored
GROUP BY doc_id, held_out, n
