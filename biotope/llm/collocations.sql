-- The best phrases of each language, rated at their weakest cut.
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(lower_ascii, '[.,;:!?\x0A-\x0D]')) AS piece
  FROM (SELECT lang, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lower_ascii FROM documents)
), worded AS (
  SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces
), phrases AS (
  SELECT lang, k, array_to_string(w[i:i + k - 1], ' ') AS phrase, count(*) AS f
  FROM worded, range(1, 5) AS ks(k), unnest(range(1, len(w) - k + 2)) AS s(i)
  GROUP BY ALL
), candidates AS (
  SELECT * FROM phrases WHERE k > 1 AND f >= 30
), cuts AS (
  SELECT c.lang, c.k, c.phrase, c.f AS a, j, l.f AS l, r.f AS r, (2000000::hugeint * c.f) // (l.f + r.f) AS score
  FROM (SELECT *, string_split(phrase, ' ') AS w, unnest(range(1, k)) AS j FROM candidates) c
  JOIN phrases l ON l.lang = c.lang AND l.phrase = array_to_string(c.w[1:j], ' ')
  JOIN phrases r ON r.lang = c.lang AND r.phrase = array_to_string(c.w[j + 1:], ' ')
), scored AS (
  SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, j) = 1
), inner_phrases AS (
  SELECT lang, f, k, string_split(phrase, ' ') AS w, m, i FROM candidates, range(2, 4) AS ms(m), range(1, 4) AS iss(i)
  WHERE m < k AND i + m - 1 <= k
), dropped AS (
  SELECT DISTINCT c.lang, c.phrase FROM candidates c
  JOIN (SELECT lang, array_to_string(w[i:i + m - 1], ' ') AS phrase, max(f) AS f FROM inner_phrases GROUP BY ALL) x
  ON x.lang = c.lang AND x.phrase = c.phrase AND 100 * x.f >= 80 * c.f
), sizes AS (
  SELECT lang, sum(f) AS n FROM phrases WHERE k = 1 GROUP BY lang
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n::bigint AS n, score::bigint AS score
FROM scored ANTI JOIN dropped USING (lang, phrase) JOIN sizes USING (lang)
QUALIFY rank <= 2000
