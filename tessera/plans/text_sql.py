"""Reference SQL for the text reports, in portable SQL over ``wiki_lines``.

RE2 has no Unicode Uppercase property, so the reference uses the letter
categories Lu and Ll/Lt, which agree with it on letters.
"""

# Kept tokens of every line: shard, line_no, pos (piece index), word.
TOKENS_SQL = r"""
WITH d AS (SELECT shard, line_no, string_split(value, chr(9))[3] AS text FROM wiki_lines),
p AS (SELECT shard, line_no, string_split_regex(text, '[ \t\n\x0B\f\r]+') AS parts FROM d WHERE text IS NOT NULL),
e AS (SELECT shard, line_no, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS pos, unnest(parts) AS piece FROM p),
t AS (SELECT shard, line_no, pos, regexp_extract(piece, '[\p{L}\p{M}\p{N}._-]+', 0) AS word FROM e)
SELECT shard, line_no, pos, word FROM t WHERE word <> ''
"""

CORPUS_SCAN_SQL = r"""
SELECT shard, line_no, string_split(value, chr(9))[1] AS url, string_split(value, chr(9))[2] AS title,
       string_split(value, chr(9))[3] AS text
FROM wiki_lines
"""

TOKEN_CONTEXT_SQL = f"""
WITH k AS ({TOKENS_SQL})
SELECT shard, line_no, pos,
       lag(word) OVER (PARTITION BY shard, line_no ORDER BY pos) AS prev, word,
       lead(word) OVER (PARTITION BY shard, line_no ORDER BY pos) AS next
FROM k
"""

LONGEST_WORD_SQL = f"""
WITH k AS ({TOKENS_SQL})
SELECT word, CAST(length(word) AS INTEGER) AS word_length FROM k ORDER BY length(word) DESC, word LIMIT 1
"""

AVERAGE_WORD_LENGTH_SQL = f"""
WITH k AS ({TOKENS_SQL}) SELECT avg(length(word)) AS avg_word_length FROM k
"""

LATIN_WORD_COUNTS_SQL = f"""
WITH k AS ({TOKENS_SQL})
SELECT lower(word) AS word_lower, count(*) AS count FROM k WHERE regexp_matches(word, '^[a-zA-Z]+$') GROUP BY 1
"""

TOP_LATIN_WORD_SQL = f"""
WITH c AS ({LATIN_WORD_COUNTS_SQL}) SELECT word_lower, count FROM c ORDER BY count DESC, word_lower LIMIT 1
"""

WORD_FREQUENCIES_SQL = f"""
WITH k AS ({TOKENS_SQL})
SELECT lower(word) AS word_lower, count(*) AS count, count(DISTINCT (shard, line_no)) AS docs FROM k GROUP BY 1
"""

DOCUMENT_WORD_STATS_SQL = f"""
WITH d AS (SELECT shard, line_no FROM wiki_lines WHERE string_split(value, chr(9))[3] IS NOT NULL),
k AS ({TOKENS_SQL}),
s AS (SELECT shard, line_no, count(*) AS n, sum(length(word)) AS c, max(length(word)) AS m FROM k GROUP BY 1, 2)
SELECT d.shard, d.line_no, coalesce(s.n, 0) AS n_tokens, CAST(coalesce(s.c, 0) AS BIGINT) AS n_chars,
       CAST(s.m AS INTEGER) AS longest_length, s.c / s.n AS avg_word_length
FROM d LEFT JOIN s ON d.shard = s.shard AND d.line_no = s.line_no
"""

MOSTLY_CAPITALIZED_SQL = f"""
WITH k AS ({TOKENS_SQL})
SELECT lower(word) AS word_lower, count(*) AS total_count,
       count(*) FILTER (WHERE regexp_matches(word, '^\\p{{Lu}}')) AS capitalized_count
FROM k GROUP BY 1
HAVING count(*) > 10 AND capitalized_count / count(*) > 0.5
"""

MOSTLY_CAPITALIZED_LEGACY_SQL = f"""
WITH k AS ({TOKENS_SQL})
SELECT lower(word) AS word_lower, count(*) AS total_count,
       count(*) FILTER (WHERE regexp_matches(word, '^[A-ZА-Я]')) AS capitalized_count
FROM k GROUP BY 1
HAVING count(*) > 10 AND capitalized_count / count(*) > 0.5
"""

CAPITALIZATION_RULE_DIFF_SQL = f"""
WITH k AS ({TOKENS_SQL}),
c AS (SELECT lower(word) AS word_lower, count(*) AS total_count,
             count(*) FILTER (WHERE regexp_matches(word, '^\\p{{Lu}}')) AS cu,
             count(*) FILTER (WHERE regexp_matches(word, '^[A-ZА-Я]')) AS cl
      FROM k GROUP BY 1),
f AS (SELECT *, total_count > 10 AND cu / total_count > 0.5 AS iu, total_count > 10 AND cl / total_count > 0.5 AS il FROM c)
SELECT word_lower, iu AS in_unicode, il AS in_legacy, total_count, cu AS capitalized_unicode, cl AS capitalized_legacy
FROM f WHERE iu <> il
"""

SHORT_ABBREVIATIONS_SQL = f"""
WITH x AS ({TOKEN_CONTEXT_SQL}),
c AS (SELECT * FROM x WHERE regexp_matches(word, '^[\\p{{L}}\\p{{M}}]{{1,2}}\\.$')),
s AS (SELECT lower(word) AS word_lower, count(*) AS total_count,
             count(*) FILTER (WHERE NOT (regexp_matches(word, '\\p{{Lu}}') AND NOT regexp_matches(word, '[\\p{{Ll}}\\p{{Lt}}]'))
                                AND NOT coalesce(regexp_matches(prev, '^\\p{{Lu}}'), false)) AS suitable_count
      FROM c GROUP BY 1)
SELECT * FROM s WHERE suitable_count / total_count > 0.5 ORDER BY total_count DESC, word_lower
"""

DOTTED_ABBREVIATIONS_SQL = f"""
WITH k AS ({TOKENS_SQL}),
c AS (SELECT * FROM k WHERE regexp_matches(word, '^\\p{{L}}\\.\\p{{L}}\\.$')),
s AS (SELECT lower(word) AS word_lower, count(*) AS total_count,
             count(*) FILTER (WHERE NOT (regexp_matches(word, '\\p{{Lu}}') AND NOT regexp_matches(word, '[\\p{{Ll}}\\p{{Lt}}]'))) AS suitable_count
      FROM c GROUP BY 1)
SELECT * FROM s WHERE suitable_count / total_count > 0.5 ORDER BY total_count DESC, word_lower
"""

SHORT_ABBREVIATIONS_TOP20_SQL = f"SELECT * FROM ({SHORT_ABBREVIATIONS_SQL}) LIMIT 20"
DOTTED_ABBREVIATIONS_TOP20_SQL = f"SELECT * FROM ({DOTTED_ABBREVIATIONS_SQL}) LIMIT 20"

SHORT_ABBREVIATION_COUNTS_SQL = f"""
WITH k AS ({TOKENS_SQL})
SELECT word, count(*) AS count FROM k WHERE regexp_matches(word, '^[\\p{{L}}\\p{{M}}]{{1,2}}\\.$')
GROUP BY 1 ORDER BY count DESC, word
"""

DOTTED_ABBREVIATION_COUNTS_SQL = f"""
WITH k AS ({TOKENS_SQL})
SELECT word, count(*) AS count FROM k WHERE regexp_matches(word, '^\\p{{L}}\\.\\p{{L}}\\.$')
GROUP BY 1 ORDER BY count DESC, word
"""

DUPLICATE_LINES_SQL = """
SELECT arg_min(shard, (shard, line_no)) AS first_shard, arg_min(line_no, (shard, line_no)) AS first_line_no,
       count(*) AS copies, length(value) AS n_chars
FROM wiki_lines WHERE value <> '' GROUP BY value HAVING count(*) > 1
"""

_SUMMARY_TAIL = """
SELECT (SELECT count(*) FROM k) AS token_count,
       (SELECT avg(length(word)) FROM k) AS avg_word_length,
       (SELECT word FROM k ORDER BY length(word) DESC, word LIMIT 1) AS longest_word,
       (SELECT CAST(length(word) AS INTEGER) FROM k ORDER BY length(word) DESC, word LIMIT 1) AS longest_length,
       (SELECT lower(word) FROM k WHERE regexp_matches(word, '^[a-zA-Z]+$') GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_latin_word,
       (SELECT count(*) FROM k WHERE regexp_matches(word, '^[a-zA-Z]+$') GROUP BY lower(word) ORDER BY count(*) DESC, lower(word) LIMIT 1) AS top_latin_count
"""

CORPUS_WORD_REPORT_SQL = f"WITH k AS ({TOKENS_SQL}) {_SUMMARY_TAIL}"

# Neighbouring words that occur together more than ten times, with their lift.
WORD_COLLOCATIONS_SQL = f"""
WITH k AS ({TOKENS_SQL}),
t AS (SELECT lower(word) AS w, lead(lower(word)) OVER (PARTITION BY shard, line_no ORDER BY pos) AS following FROM k),
n AS (SELECT w, count(*) AS uses FROM t GROUP BY 1),
p AS (SELECT w, following, count(*) AS uses FROM t WHERE following IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 10)
SELECT p.w AS first, p.following AS second, p.uses AS count, a.uses AS first_count, b.uses AS second_count,
       p.uses * (SELECT count(*) FROM t)::DOUBLE / (a.uses::DOUBLE * b.uses) AS lift
FROM p JOIN n a ON p.w = a.w JOIN n b ON p.following = b.w
"""

# The ten words of each line with the highest count times inverse document frequency.
ARTICLE_KEYWORDS_SQL = f"""
WITH k AS ({TOKENS_SQL}),
c AS (SELECT shard, line_no, lower(word) AS word, count(*) AS count FROM k GROUP BY 1, 2, 3),
d AS (SELECT word, count(*) AS docs FROM c GROUP BY 1),
s AS (SELECT shard, line_no, c.word, count, docs,
             round(count * ln((SELECT count(DISTINCT (shard, line_no)) FROM k)::DOUBLE / docs), 9) AS score
      FROM c JOIN d ON c.word = d.word),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY shard, line_no ORDER BY score DESC, word) AS INTEGER) AS rank FROM s)
SELECT shard, line_no, rank, word, count, docs, score FROM r WHERE rank <= 10
"""
