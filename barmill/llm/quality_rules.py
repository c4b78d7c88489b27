"""Rule-based quality filtering using text statistics and a likelihood ratio against trusted text.

The ratio is the importance weight of Xie et al. (2023), "Data Selection for Language Models via
Importance Resampling", normalized per n-gram. Implemented entirely with Spark SQL expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.llm.corpus import WORD_PATTERN, bind_once, deduplicate_by_id, text_or_empty
from barmill.storage import materialize

_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Tokenize punctuation separately so that it is counted independently of the adjacent word.
_TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"
_REPEAT_NGRAM_SIZE = 3


def apply_quality_rules(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_log_ratio: float = -0.25,
    buckets: int = 2**14,
) -> DataFrame:
    """Evaluate each document on its text statistics and its similarity to the ``trusted`` texts.

    Returns ``doc_id``, the columns of :func:`text_statistics`, and

    - ``base_failed``: the text has fewer than ``min_words`` words, or more than
      ``max_repeat_percent`` percent of them are repeated;
    - ``kept``: the text passes the base rules and its log ratio is at least ``min_log_ratio``;
    - ``log_ratio``: the mean of :func:`ngram_log_ratios` over its unigrams and bigrams.

    Texts are never truncated, and null texts are treated as empty. The log ratio is 0 for texts
    without tokens, and for all texts if ``trusted`` is empty. Rows with a null ``doc_id`` are
    dropped, duplicate ids resolve to the greatest text, and other columns are ignored.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    bucket_ratios = ngram_log_ratios(docs, trusted, buckets)
    doc_ratios = (
        _hashed_ngrams(docs, buckets, "doc_id")
        .join(F.broadcast(bucket_ratios), "bucket")
        .groupBy("doc_id")
        .agg(F.avg("log_ratio").alias("log_ratio"))
    )
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeated > max_repeat_percent * n_words
    )
    statistics = text_statistics(docs)
    log_ratio = F.zeroifnull("log_ratio")
    return statistics.join(doc_ratios, "doc_id", "left").select(
        *statistics.columns,
        base_failed.alias("base_failed"),
        (~base_failed & (log_ratio >= min_log_ratio)).alias("kept"),
        log_ratio.alias("log_ratio"),
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the following counts for each row. All are 0 for a null text.

    - ``n_words`` and ``word_chars``: words and their total length in code points;
    - ``n_symbols``: occurrences of ``# * $ % & | < >``;
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words covered by any trigram that occurs more than once.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    word_counts = bind_once(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), _word_counts
    )
    counts = {
        "n_words": F.col("words.count"),
        "word_chars": F.col("words.chars"),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": bind_once(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": F.col("words.repeated"),
    }
    return docs.select("doc_id", "text", word_counts.alias("words")).select(
        "doc_id", *[count.cast("bigint").alias(name) for name, count in counts.items()]
    )


def ngram_log_ratios(raw: DataFrame, trusted: DataFrame, buckets: int) -> DataFrame:
    """Compute the log ratio of trusted to raw probability for each hashed n-gram ``bucket``.

    Both multinomials are estimated from all rows, and the result has at most ``buckets`` rows. The
    trusted distribution is smoothed with ``buckets`` pseudocounts that follow the raw distribution,
    so log ratios stay near 0 when there is little trusted data.
    """
    texts = raw.select("text", F.lit(False).alias("trusted")).union(
        trusted.select("text", F.lit(True))
    )
    counts = materialize(
        _hashed_ngrams(texts, buckets, "trusted")
        .groupBy("bucket")
        .agg(
            F.count_if("trusted").alias("target"),
            F.count_if(~F.col("trusted")).alias("raw"),
        )
    )
    target_total, raw_total = (
        counts.agg(F.sum("target"), F.sum("raw")).fillna(0).first()
    )
    raw_prob = F.col("raw") / raw_total
    target_prob = (F.col("target") + buckets * raw_prob) / (target_total + buckets)
    return counts.filter(F.col("raw") > 0).select(
        "bucket", F.log(target_prob / raw_prob).alias("log_ratio")
    )


def _hashed_ngrams(texts: DataFrame, buckets: int, key_col: str) -> DataFrame:
    """Return ``key_col`` and a hash ``bucket`` for each unigram and bigram.

    The last token forms a bigram with an empty end-of-text marker.
    """
    tokens = F.regexp_extract_all(text_or_empty(), F.lit(_TOKEN_PATTERN), 0)

    def to_bigrams(unigrams: Column) -> Column:
        return F.arrays_zip(
            unigrams, F.slice(F.array_append(unigrams, ""), 2, F.size(unigrams))
        )

    hashes = F.array(F.xxhash64("token"), F.xxhash64("token", "successor"))
    return (
        texts.select(
            key_col, F.inline(bind_once(tokens, to_bigrams)).alias("token", "successor")
        )
        .select(key_col, F.explode(hashes).alias("hash"))
        .select(key_col, F.pmod("hash", buckets).alias("bucket"))
    )


def _word_counts(words: Column) -> Column:
    n_repeated = F.when(
        F.size(words) > _REPEAT_NGRAM_SIZE, _count_repeated_words(words)
    ).otherwise(0)
    return F.struct(
        F.size(words).alias("count"),
        F.length(F.concat_ws("", words)).alias("chars"),
        n_repeated.alias("repeated"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Sorting the n-grams by hash makes duplicates adjacent, in O(n log n) for any text.
    """

    def hash_ngram(start: Column) -> Column:
        ngram_words = [words[start + offset] for offset in range(_REPEAT_NGRAM_SIZE)]
        return F.struct(F.xxhash64(*ngram_words).alias("hash"), start.alias("start"))

    def get_word_positions(ngram: Column) -> Column:
        return F.sequence(ngram["start"], ngram["start"] + _REPEAT_NGRAM_SIZE - 1)

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_hash = F.get(ngrams, index - 1)["hash"]
            next_hash = F.get(ngrams, index + 1)["hash"]
            return (ngram["hash"] == prev_hash) | (ngram["hash"] == next_hash)

        duplicates = F.filter(ngrams, is_duplicate)
        return F.size(
            F.array_distinct(F.flatten(F.transform(duplicates, get_word_positions)))
        )

    starts = F.sequence(F.lit(0), F.size(words) - _REPEAT_NGRAM_SIZE)
    return bind_once(F.sort_array(F.transform(starts, hash_ngram)), count_covered_words)
