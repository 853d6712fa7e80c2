"""Independent SQL (DuckDB dialect) stating the results for the life-expectancy jobs, over a view ``life_lines``."""

# Plain comma cut; a line is accepted when field 3, trimmed, is a finite decimal.
_PARSED = r"""
parsed AS (
  SELECT source_file, line_no, value, string_split(value, ',') AS f,
         regexp_replace(regexp_replace(coalesce(string_split(value, ',')[4], ''), '^\s+', ''), '\s+$', '') AS m
  FROM life_lines),
accepted AS (
  SELECT source_file, line_no, f[1] AS country, trunc(m::DOUBLE)::BIGINT AS life_expect
  FROM parsed
  WHERE len(f) >= 4 AND regexp_full_match(m, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))"""

LIFE_LINE_PARSE = f"""WITH {_PARSED}
SELECT source_file, line_no, country, life_expect FROM accepted"""

LIFE_LINE_REJECTS = r"""
WITH parsed AS (
  SELECT source_file, line_no, value, string_split(value, ',') AS f,
         regexp_replace(regexp_replace(coalesce(string_split(value, ',')[4], ''), '^\s+', ''), '\s+$', '') AS m
  FROM life_lines)
SELECT source_file, line_no, value,
       CASE WHEN len(f) < 4 THEN 'too_few_fields' ELSE 'bad_value' END AS reason
FROM parsed
WHERE NOT (len(f) >= 4 AND regexp_full_match(m, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))"""

LIFE_EXPECTANCY_REPORT = f"""WITH {_PARSED}
SELECT country, max(life_expect) AS max_life_expect FROM accepted GROUP BY country
ORDER BY max_life_expect DESC, country"""

MAX_LIFE_RANKED = f"""WITH {_PARSED},
m AS (SELECT country, max(life_expect) AS max_life_expect FROM accepted GROUP BY country)
SELECT country, max_life_expect,
       (row_number() OVER (ORDER BY max_life_expect DESC, country))::INTEGER AS rank,
       country || ' -' || max_life_expect::VARCHAR || ' lat' AS label
FROM m"""

LIFE_MIN_MAX_PER_COUNTRY = f"""WITH {_PARSED}
SELECT country, count(*)::BIGINT AS lines, min(life_expect) AS min_life_expect,
       max(life_expect) AS max_life_expect, avg(life_expect)::DOUBLE AS avg_life_expect
FROM accepted GROUP BY country"""

LIFE_VALUE_HISTOGRAM = f"""WITH {_PARSED},
b AS (SELECT CASE WHEN min(life_expect) = max(life_expect) THEN min(life_expect) - 0.5
                  ELSE min(life_expect) END::DOUBLE AS lo,
             CASE WHEN min(life_expect) = max(life_expect) THEN max(life_expect) + 0.5
                  ELSE max(life_expect) END::DOUBLE AS hi FROM accepted),
binned AS (SELECT least(floor((life_expect - lo) / ((hi - lo) / 30)), 29)::INTEGER AS bin
           FROM accepted, b),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin)
SELECT g.bin::INTEGER AS bin, lo + g.bin * (hi - lo) / 30 AS lo_edge,
       CASE WHEN g.bin = 29 THEN hi ELSE lo + (g.bin + 1) * (hi - lo) / 30 END AS hi_edge,
       coalesce(n, 0)::BIGINT AS lines
FROM range(30) g(bin) CROSS JOIN b LEFT JOIN counts c ON c.bin = g.bin"""

# Quoted rule: a field starting with a quote runs to its closing quote, "" inside stands for one quote.
_QUOTED_FIELD = '(?:"(?:[^"]|"")*"|[^,"][^,]*|)'
LIFE_EXPECTANCY_QUOTED_REPORT = rf"""
WITH lines AS (
  SELECT value,
         CASE WHEN NOT contains(value, '"') THEN string_split(value, ',')
              ELSE list_transform(regexp_extract_all(',' || value, ',({_QUOTED_FIELD})', 1),
                                  lambda f: CASE WHEN starts_with(f, '"')
                                                 THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END)
         END AS f,
         contains(value, '"') AND NOT regexp_full_match(value, '{_QUOTED_FIELD}(?:,{_QUOTED_FIELD})*') AS malformed
  FROM life_lines),
parsed AS (
  SELECT f[1] AS country,
         regexp_replace(regexp_replace(coalesce(f[4], ''), '^\s+', ''), '\s+$', '') AS m
  FROM lines WHERE NOT malformed AND len(f) >= 4)
SELECT country, max(trunc(m::DOUBLE)::BIGINT) AS max_life_expect FROM parsed
WHERE regexp_full_match(m, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
GROUP BY country ORDER BY max_life_expect DESC, country"""

# Folded name: surrounding white space removed, NFC, lower case.
_FOLD = r"lower(nfc_normalize(regexp_replace(country, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')))"

LIFE_COUNTRY_KEY_VARIANTS = f"""WITH {_PARSED},
c AS (SELECT country, count(*)::BIGINT AS lines FROM accepted GROUP BY country),
f AS (SELECT {_FOLD} AS folded, country, lines FROM c)
SELECT folded, country, lines FROM f
WHERE folded IN (SELECT folded FROM f GROUP BY folded HAVING count(*) >= 2)"""

LIFE_EXPECTANCY_FOLDED_REPORT = f"""WITH {_PARSED},
c AS (SELECT country, count(*) AS lines, max(life_expect) AS m FROM accepted GROUP BY country),
f AS (SELECT {_FOLD} AS folded, count(*)::BIGINT AS spellings, sum(lines)::BIGINT AS lines,
             max(m)::BIGINT AS max_life_expect
      FROM c GROUP BY 1)
SELECT folded, spellings, lines, max_life_expect,
       (row_number() OVER (ORDER BY max_life_expect DESC, folded))::INTEGER AS rank FROM f"""
