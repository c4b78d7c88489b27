"""DuckDB reference queries for the corpus operations that have exact results."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER = "translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

EMBEDDING_NEAR_DUPLICATES_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id
      AND CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.98 END
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT r.vec_id, l.other FROM reached r JOIN links l ON l.vec_id = r.other
)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reached r GROUP BY vec_id
"""

TEXT_NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, {_WORDS.format(text=_LOWER.format(text="text"))} AS w FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(w) - 4, least(len(w), 1))),
        lambda i: array_to_string(w[i + 1:i + 5], ' '))) AS shingles
    FROM words
), held AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id, min(len(shingles)) AS n_shingles, min(other) AS component_id
FROM reached JOIN sets USING (doc_id) GROUP BY doc_id
"""

SHARED_LINE_REMOVAL_SQL = f"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place FROM split
), keyed AS (
    SELECT *, {_LOWER.format(text=f"trim(line, {_SPACE})")} AS key FROM lines
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

TEXT_STATISTICS_SQL = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS.format(text="text")} AS w,
           list_filter(string_split(body, chr(10)), lambda l: trim(l, {_SPACE}) <> '') AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(w) AS word, unnest(range(len(w))) AS place FROM split
), windows AS (
    SELECT *, lead(word) OVER doc AS second, lead(word, 2) OVER doc AS third
    FROM words WINDOW doc AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, place FROM windows WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1
), covered AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeats
)
SELECT doc_id, len(w) AS n_words, length(translate(body, {_SPACE}, '')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       (SELECT count(DISTINCT place) FROM covered c WHERE c.doc_id = s.doc_id) AS n_repeat_words
FROM split s
"""

# The default template adds 14 characters per turn, plus one per backslash or control string.
CONVERSATION_AUDIT_SQL = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS who, coalesce(text, '') AS said FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(who || chr(10) || said || chr(10), '' ORDER BY turn NULLS LAST, who, said)
               AS everything,
           coalesce(string_agg(said, '' ORDER BY turn NULLS LAST, said)
                    FILTER (who = 'assistant'), '') AS loss,
           sum(14 + length(who) + len(regexp_extract_all(who, '\\|### |</turn>|: '))
               + length(said) + len(regexp_extract_all(said, '\\|### |</turn>'))) AS chars
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(everything) AS turns_sha256, length(loss) AS loss_chars,
       sha256(loss) AS loss_sha256, chars::BIGINT AS formatted_chars
FROM joined
"""
