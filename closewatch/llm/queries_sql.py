"""DuckDB SQL for the corpus queries whose results can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase


def _words_sql(pattern: str) -> str:
    lowercased = (
        f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    return f"regexp_extract_all({lowercased}, '{pattern}')"


def _ngrams_sql(width: int) -> str:
    """Build SQL for the `width`-grams of `words`. A shorter, non-empty list yields one n-gram."""
    n_ngrams = f"greatest(len(words) - {width - 1}, sign(len(words)))"
    return (
        f"unnest([words[i : i + {width - 1}] FOR i IN generate_series(1, {n_ngrams})])"
    )


_BASE32_SHA1 = f"""array_to_string([
  '{ascii_uppercase}234567'[
    1 + ((('0x' || sha1(payload)[i // 8 * 10 + 1 : i // 8 * 10 + 10])::BIGINT >> 35 - i % 8 * 5)
      & 31)]
  FOR i IN range(32)], '')"""

ARCHIVED_PAGES = f"""SELECT page_id, strlen(payload) AS payload_bytes,
  {_BASE32_SHA1} AS payload_digest, if(page_id = first_id, 'response', 'revisit') AS record_type,
  nullif(first_id, page_id) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id FROM pages)"""

_PLAIN_WORDS = _words_sql(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

BENCHMARK_CONTAMINATION = f"""WITH texts AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
tokens AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
ahead AS (
  SELECT *, string_agg(word || ' ', '') OVER (
    PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
  FROM tokens),
windows AS (
  SELECT item_id, {_ngrams_sql(13)} AS run
  FROM (SELECT item_id, {_PLAIN_WORDS} AS words FROM benchmark)),
hits AS (
  SELECT doc_id, count(DISTINCT covered) AS n, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
  FROM (SELECT doc_id, item_id, unnest(range(place, place + len(run))) AS covered
        FROM ahead JOIN windows ON word = run[1]
        WHERE starts_with(passage, array_to_string(run, ' ') || ' '))
  GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
  sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
  n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""

_SPACED_WORDS = _words_sql(r"[^\x20\x09-\x0D]+")

NEAR_DUPLICATE_GROUPS = f"""WITH RECURSIVE shingles AS MATERIALIZED (
  SELECT DISTINCT doc_id, array_to_string(run, ' ') AS shingle
  FROM (SELECT doc_id, {_ngrams_sql(5)} AS run
        FROM (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents))),
sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
  SELECT a.doc_id AS here, b.doc_id AS there FROM sized a JOIN sized b USING (shingle)
  WHERE a.doc_id <> b.doc_id GROUP BY a.doc_id, b.doc_id, a.size, b.size
  HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reach(doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents
  UNION SELECT doc_id, there FROM reach JOIN links ON here = other)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles,
  min(other) AS component_id, (SELECT count(*) FROM links WHERE here = r.doc_id) AS n_links
FROM reach r GROUP BY doc_id"""
