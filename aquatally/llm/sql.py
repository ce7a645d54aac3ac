"""Brute-force DuckDB reference queries, used by the tests to verify the results that are expressible in SQL."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"

REPEATED_PASSAGES = f"""
WITH docs AS (SELECT row_number() OVER () AS doc, doc_id, {_WORDS.format("text")} AS words FROM documents),
starts AS (SELECT doc, doc_id, unnest(range(1, len(words) - 48)) AS start,
                  unnest([md5(array_to_string(words[i:i + 49], ' ')) FOR i IN range(1, len(words) - 48)]) AS run
           FROM docs),
repeats AS (SELECT doc, start FROM starts QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)),
removed AS (SELECT DISTINCT doc, unnest(range(start, start + 50)) AS place FROM repeats),
placed AS (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
kept AS (SELECT doc, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
         FROM placed ANTI JOIN removed USING (doc, place) GROUP BY doc)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc)
"""

# Assumes doc_id is unique.
DEDUPLICATED_LINES = f"""
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
lines AS (SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS place,
                 list_distinct({_WORDS.format("line")}) AS words
          FROM numbered),
postings AS (SELECT place, len(words) AS size, unnest(words) AS word FROM lines),
removed AS (SELECT DISTINCT a.place FROM postings a JOIN postings b USING (word)
            WHERE b.place < a.place AND 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
            GROUP BY a.place, b.place, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))),
rewritten AS (SELECT doc_id, count(*) FILTER (len(words) > 0) AS n_lines, count(removed.place) AS n_removed,
                     coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (removed.place IS NULL), '') AS text
              FROM lines LEFT JOIN removed ON lines.place = removed.place GROUP BY doc_id)
SELECT doc_id, rewritten.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN rewritten USING (doc_id)
"""

# The quality filter's output columns that do not depend on a model.
BASE_MEASURES = f"""
WITH docs AS (SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS text, {_WORDS.format("text")} AS words,
                     [line FOR line IN string_split(coalesce(text, ''), chr(10))
                      IF len({_WORDS.format("line")}) > 0] AS lines
              FROM documents),
starts AS (SELECT doc, unnest(range(1, len(words) - 3)) AS start,
                  unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS run
           FROM docs),
repeats AS (SELECT doc, start FROM starts QUALIFY count(*) OVER (PARTITION BY doc, run) > 1),
covered AS (SELECT doc, count(DISTINCT place) AS n
            FROM (SELECT doc, unnest(range(start, start + 5)) AS place FROM repeats) GROUP BY doc)
SELECT doc_id, len(words) AS n_words, coalesce(list_sum([length(w) FOR w IN words]), 0)::BIGINT AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (doc)
"""

# The URL filter's output columns that do not depend on a model.
FITTING_URL_RULES = """
WITH parts AS (SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
                      translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
               FROM pages),
rules (site, prefix) AS (VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'),
                                ('net', '/es/'), ('net', '/fr/'))
SELECT page_id, host, path,
       (SELECT arg_max(site || prefix, length(site || prefix)) FROM rules
        WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)) AS rule
FROM parts
"""
