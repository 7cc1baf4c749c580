"""DuckDB reference queries for the corpus jobs, covering the columns that do not depend on a model or rule table."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER equals AS keep_id, count(*) OVER equals AS group_size,
       row_number() OVER (PARTITION BY content ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(content) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS content FROM documents)
WINDOW equals AS (PARTITION BY content)"""

CORE_LICENSE_NOTICES = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), labelled AS (
    SELECT doc_id, len(words) AS n_words,
           [CASE WHEN words[i:i + 3] = ['under', 'the', 'mit', 'license'] THEN 'mit'
                 WHEN words[i:i + 3] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
                 WHEN words[i:i + 2] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END
            FOR i IN range(1, len(words) + 1)] AS labels
    FROM split
), placed AS (
    SELECT *, [i FOR i IN range(n_words) IF labels[i + 1] IS NOT NULL] AS starts FROM labelled
)
SELECT doc_id, n_words, len(starts) AS n_base, list_min(starts) AS first_word, list_max(starts) AS last_word,
       coalesce(array_to_string(list_sort(list_distinct(labels)), ','), '') AS base_labels
FROM placed"""

URL_RULE_MATCHES = """
WITH located AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
), rules(domain, prefix) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')
)
SELECT page_id, host, path,
       (SELECT arg_max(domain || prefix, length(domain || prefix)) FROM rules
        WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)) AS rule
FROM located"""

QUALITY_MEASUREMENTS = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS place, doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), single AS (
    SELECT place, unnest(words) AS word, unnest(range(len(words))) AS start FROM split
), windows AS (
    SELECT place, start, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM single WINDOW onward AS (PARTITION BY place ORDER BY start)
), repeated AS (
    SELECT place, start FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY place, phrase) > 1
), covered AS (
    SELECT place, count(DISTINCT word) AS n_covered
    FROM (SELECT place, unnest([start, start + 1, start + 2]) AS word FROM repeated) GROUP BY place
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (place)"""
