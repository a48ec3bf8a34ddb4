-- The ten best documents for each item, scored term by term.
WITH words AS (
  SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS w
  FROM documents
), lengths AS (
  SELECT doc_id, len(w)::bigint AS n FROM words WHERE len(w) > 0
), totals AS (
  SELECT count(*)::bigint AS docs, sum(n)::bigint AS total FROM lengths
), counts AS (
  SELECT doc_id, term, count(*)::bigint AS tf FROM (SELECT doc_id, unnest(w) AS term FROM words) GROUP BY ALL
), weights AS (
  SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::bigint AS weight
  FROM (SELECT term, count(*)::bigint AS df FROM counts GROUP BY term), totals
), items AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark
), scores AS (
  SELECT item_id, doc_id, sum(weight * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // total))))::bigint AS score
  FROM items JOIN weights USING (term) JOIN counts USING (term) JOIN lengths USING (doc_id), totals
  GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::int AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
