-- Hashed feature index of every row of `terms(term)`: the non-negative
-- remainder modulo 10,000 of the signed 32-bit MurmurHash3 (x86 variant,
-- seed 42) of the term's UTF-8 bytes, the index Spark ML's HashingTF uses.
-- 32-bit arithmetic is done in BIGINT/HUGEINT and reduced modulo 2^32.
hash_in AS (
  SELECT term, hex(encode(term)) AS hx, octet_length(encode(term)) AS n FROM terms
),
hash_blocks AS (
  SELECT term, hx, n,
         list_transform(range(0, n // 4), lambda i:
           ('0x' || substr(hx, 8 * i + 1, 2))::BIGINT
           + ('0x' || substr(hx, 8 * i + 3, 2))::BIGINT * 256
           + ('0x' || substr(hx, 8 * i + 5, 2))::BIGINT * 65536
           + ('0x' || substr(hx, 8 * i + 7, 2))::BIGINT * 16777216) AS words
  FROM hash_in
),
hash_mixed AS (
  SELECT term, hx, n,
         list_transform(
           list_transform(words, lambda k: ((k::HUGEINT * 3432918353) % 4294967296)::BIGINT),
           lambda m: ((((m << 15) | (m >> 17)) & 4294967295)::HUGEINT * 461845907 % 4294967296)::BIGINT
         ) AS ks
  FROM hash_blocks
),
hash_body AS (
  SELECT term, hx, n,
         list_reduce(list_prepend(42::BIGINT, ks), lambda h, k:
           ((((xor(h, k) << 13) | (xor(h, k) >> 19)) & 4294967295)::HUGEINT * 5 + 3864292196)
             % 4294967296)::BIGINT AS h
  FROM hash_mixed
),
hash_tail AS (
  SELECT term, n, h,
         CASE WHEN n % 4 = 0 THEN NULL ELSE
           ('0x' || substr(hx, 8 * (n // 4) + 1, 2))::BIGINT
           + CASE WHEN n % 4 >= 2 THEN ('0x' || substr(hx, 8 * (n // 4) + 3, 2))::BIGINT * 256 ELSE 0 END
           + CASE WHEN n % 4 = 3 THEN ('0x' || substr(hx, 8 * (n // 4) + 5, 2))::BIGINT * 65536 ELSE 0 END
         END AS k1
  FROM hash_body
),
hash_tail_mixed AS (
  SELECT term, n, h, ((k1::HUGEINT * 3432918353) % 4294967296)::BIGINT AS m FROM hash_tail
),
hash_final AS (
  SELECT term,
         xor(CASE WHEN m IS NULL THEN h
                  ELSE xor(h, ((((m << 15) | (m >> 17)) & 4294967295)::HUGEINT * 461845907
                               % 4294967296)::BIGINT) END, n::BIGINT) AS h0
  FROM hash_tail_mixed
),
hash_fmix1 AS (
  SELECT term, ((xor(h0, h0 >> 16)::HUGEINT * 2246822507) % 4294967296)::BIGINT AS h1 FROM hash_final
),
hash_fmix2 AS (
  SELECT term, ((xor(h1, h1 >> 13)::HUGEINT * 3266489909) % 4294967296)::BIGINT AS h2 FROM hash_fmix1
),
hashed AS (
  SELECT term,
         CAST(((CASE WHEN xor(h2, h2 >> 16) >= 2147483648 THEN xor(h2, h2 >> 16) - 4294967296
                     ELSE xor(h2, h2 >> 16) END) % 10000 + 10000) % 10000 AS INTEGER) AS feature
  FROM hash_fmix2
)
