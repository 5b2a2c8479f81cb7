-- uses: document_words
WITH folds AS (
    -- CRC-32 of the id's digits, bit by bit.
    SELECT doc_id, xor(4294967295, list_reduce(
        flatten(list_transform(string_split(doc_id::VARCHAR, ''), lambda digit: [(ascii(digit) >> n) & 1 FOR n IN range(8)])),
        lambda crc, next: xor(crc >> 1, xor(crc & 1, next) * 3988292384), 4294967295)) % 7 = 2 AS held_out
    FROM documents
),
tokens AS (SELECT doc_id, held_out, unnest(list_append(words, ' ')) AS token FROM document_words JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT sum(seen) FROM counts)::BIGINT AS train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
