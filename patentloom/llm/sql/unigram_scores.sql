-- The exact columns of `language_model_scores`, for DuckDB over a view named documents.
WITH checksums AS (
    -- CRC-32 of the id's digits, one bit per step; 3988292384 is its reversed polynomial.
    SELECT doc_id, text,
           xor(4294967295, list_reduce(
               flatten([[ord(d)::BIGINT, 0, 0, 0, 0, 0, 0, 0] FOR d IN split(doc_id::VARCHAR, '')]),
               lambda crc, byte: xor(xor(crc, byte) >> 1, xor(crc, byte) % 2 * 3988292384),
               4294967295)) AS checksum
    FROM documents
),
tokens AS (
    SELECT doc_id, checksum % 5 = 1 AS held_out,
           unnest(list_append(
               regexp_extract_all(
                   translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz'),
                   '[^\x20\x09-\x0D]+'),
               ' end ')) AS token
    FROM checksums
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM totals, tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out, n
