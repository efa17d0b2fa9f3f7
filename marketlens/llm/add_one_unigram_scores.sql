-- uses: document_words
WITH folds AS (
    -- The CRC-32 of the id's digits, bit by bit.
    SELECT doc_id,
           xor(list_reduce(
               flatten([[(ascii(digit) >> n) & 1 FOR n IN range(8)] FOR digit IN string_split(doc_id::TEXT, '')]),
               lambda crc, next: xor(crc >> 1, (xor(crc, next) & 1) * 3988292384),
               4294967295
           ), 4294967295) % 7 = 2 AS held_out
    FROM documents
), tokens AS (
    SELECT doc_id, held_out, unnest(list_append(words, ' ')) AS token FROM document_words JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + vocabulary + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
