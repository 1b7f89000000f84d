"""DuckDB reference implementations of selected queries, used only by the tests."""

URL_VERDICTS = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

VERBATIM_LEAKS = r"""
WITH items AS (SELECT item_id, regexp_replace(text, '[^\pL\pN]+', '', 'g') AS bare FROM benchmark),
docs AS (SELECT doc_id, regexp_replace(text, '[^\pL\pN]+', '', 'g') AS bare FROM documents)
SELECT doc_id, item_id FROM docs JOIN items ON contains(lower(docs.bare), lower(items.bare))
"""

LICENSE_NOTICE_LINES = r"""
WITH notices(license, line) AS (
    VALUES ('Apache-2.0', 'Licensed under the Apache License, Version 2.0.'),
           ('CC-BY-NC-4.0', 'Licensed under CC BY-NC 4.0.'),
           ('GPL-3.0', 'This work is licensed under the GNU General Public License, version 3.'),
           ('LicenseRef-All-Rights-Reserved', 'All rights reserved.'),
           ('MIT', 'Released under the MIT License.')
), lines AS (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents)
SELECT DISTINCT doc_id, license FROM lines JOIN notices
    ON regexp_replace(lower(lines.line), '[^\pL\pN]+', '', 'g')
     = regexp_replace(lower(notices.line), '[^\pL\pN]+', '', 'g')
"""


def _crc32(text: str) -> str:
    """Build a SQL expression that computes the CRC-32 of ASCII text, one bit per step."""
    bit = f"ord({text}[place // 8 + 1])::BIGINT >> place % 8 & 1"
    bits = f"[{bit} FOR place IN range(8 * len({text}))]"
    step = "xor(crc >> 1, 3988292384 * (xor(crc, next) & 1))"
    return f"xor(list_reduce([4294967295] || {bits}, lambda crc, next: {step}), 4294967295)"


ADD_ONE_SCORES = rf"""
WITH docs AS (
    SELECT doc_id, {_crc32("(doc_id::VARCHAR)")} % 7 = 2 AS held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS text
    FROM documents
), tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM docs
), counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT coalesce(sum(seen + 1), 0) + 1 FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""
