"""Independent SQL (DuckDB dialect) stating the results for the book jobs, over a view ``book_lines``.

Each constant states independently what the job of the same name returns;
the tests run both and compare.
"""

# Tokens cut at every single space, lower-cased, reduced to their leading a-z run.
_ASCII_WORDS = """
ascii_words AS (
  SELECT book_path, line_no, regexp_extract(lower(tok), '^[a-z]+') AS word
  FROM (SELECT book_path, line_no, unnest(string_split(value, ' ')) AS tok FROM book_lines)
  WHERE regexp_extract(lower(tok), '^[a-z]+') <> ''
)"""

_UNICODE_WORDS = r"""
unicode_words AS (
  SELECT unnest(regexp_extract_all(lower(value), '\p{L}[\p{L}\p{M}]*')) AS word FROM book_lines
)"""

WORD_COUNTS = f"""WITH {_ASCII_WORDS}
SELECT word, count(*)::BIGINT AS count FROM ascii_words GROUP BY word"""

TOP_WORDS = f"""WITH {_ASCII_WORDS},
counts AS (SELECT word, count(*)::BIGINT AS count FROM ascii_words GROUP BY word)
SELECT (row_number() OVER (ORDER BY count DESC, word))::INTEGER AS rank, word, count
FROM counts ORDER BY count DESC, word LIMIT 40"""

WORD_TOKENS = """
SELECT book_path, line_no, token_no, word FROM (
  SELECT book_path, line_no,
         (generate_subscripts(string_split(value, ' '), 1) - 1)::INTEGER AS token_no,
         regexp_extract(lower(unnest(string_split(value, ' '))), '^[a-z]+') AS word
  FROM book_lines)
WHERE word <> ''"""

WORD_COUNTS_UNICODE = f"""WITH {_UNICODE_WORDS}
SELECT word, count(*)::BIGINT AS count FROM unicode_words GROUP BY word"""

TOP_WORDS_UNICODE = f"""WITH {_UNICODE_WORDS},
counts AS (SELECT word, count(*)::BIGINT AS count FROM unicode_words GROUP BY word)
SELECT (row_number() OVER (ORDER BY count DESC, word))::INTEGER AS rank, word, count
FROM counts ORDER BY count DESC, word LIMIT 40"""

WORD_COUNTS_PER_BOOK = f"""WITH {_ASCII_WORDS}
SELECT book_path, word, count(*)::BIGINT AS count FROM ascii_words GROUP BY book_path, word"""

TOP_WORDS_PER_BOOK = f"""WITH {_ASCII_WORDS},
counts AS (SELECT book_path, word, count(*)::BIGINT AS count FROM ascii_words GROUP BY book_path, word)
SELECT book_path, rank, word, count FROM (
  SELECT book_path, (row_number() OVER (PARTITION BY book_path ORDER BY count DESC, word))::INTEGER AS rank,
         word, count FROM counts)
WHERE rank <= 40"""

VOCABULARY_SIZE_PER_BOOK = f"""WITH {_ASCII_WORDS},
lines AS (SELECT book_path, count(*)::BIGINT AS lines FROM book_lines GROUP BY book_path),
w AS (SELECT book_path, count(*)::BIGINT AS words, count(DISTINCT word)::BIGINT AS distinct_words
      FROM ascii_words GROUP BY book_path)
SELECT lines.book_path, lines.lines, coalesce(w.words, 0)::BIGINT AS words,
       coalesce(w.distinct_words, 0)::BIGINT AS distinct_words
FROM lines LEFT JOIN w USING (book_path)"""

WORD_DOCUMENT_FREQUENCY = f"""WITH {_ASCII_WORDS}
SELECT word, count(DISTINCT book_path)::BIGINT AS books, count(*)::BIGINT AS count
FROM ascii_words GROUP BY word"""

WORD_LENGTH_HISTOGRAM = f"""WITH {_ASCII_WORDS}
SELECT length(word)::INTEGER AS length, count(*)::BIGINT AS occurrences,
       count(DISTINCT word)::BIGINT AS distinct_words
FROM ascii_words GROUP BY length(word)"""

BIGRAM_COUNTS = """
WITH lines AS (
  SELECT list_filter(list_transform(string_split(value, ' '), lambda t: regexp_extract(lower(t), '^[a-z]+')),
                     lambda w: w <> '') AS w
  FROM book_lines),
pairs AS (SELECT w, unnest(generate_series(1, len(w) - 1)) AS i FROM lines WHERE len(w) >= 2)
SELECT w[i] AS first, w[i + 1] AS second, count(*)::BIGINT AS count FROM pairs GROUP BY 1, 2"""

WORD_COUNTS_DISTINCT_LINES = """
WITH once AS (SELECT DISTINCT book_path, line_no, value FROM book_lines),
words AS (
  SELECT regexp_extract(lower(tok), '^[a-z]+') AS word
  FROM (SELECT unnest(string_split(value, ' ')) AS tok FROM once))
SELECT word, count(*)::BIGINT AS count FROM words WHERE word <> '' GROUP BY word"""

TRUNCATED_WORDS = f"""WITH {_UNICODE_WORDS}
SELECT word, count(*)::BIGINT AS count, regexp_extract(word, '^[a-z]*') AS ascii_prefix
FROM unicode_words WHERE regexp_matches(word, '[^a-z]') GROUP BY word"""

BOOK_LINE_PROFILE = r"""
SELECT book_path, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE value = '')::BIGINT AS empty_lines,
       count(*) FILTER (WHERE value <> '' AND regexp_full_match(value, '[\s\x0b\x1c-\x1f\x{85}\p{Z}]+'))::BIGINT
         AS blank_lines,
       count(*) FILTER (WHERE contains(value, chr(12)))::BIGINT AS form_feed_lines,
       count(*) FILTER (WHERE suffix(value, chr(13)))::BIGINT AS cr_lines,
       max(length(value))::INTEGER AS max_chars
FROM book_lines GROUP BY book_path"""

BOOK_GLOB_SCAN = r"""
SELECT book_path, line_no, value FROM book_lines WHERE regexp_full_match(book_path, 'books/[^/]*\.txt')"""

WORD_COUNTS_NFC = f"""WITH {_UNICODE_WORDS}
SELECT nfc_normalize(word) AS word, count(*)::BIGINT AS count, count(DISTINCT word)::BIGINT AS spellings
FROM unicode_words GROUP BY 1"""
