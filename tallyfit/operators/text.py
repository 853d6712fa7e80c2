"""Word statistics over a table of text lines.

Every function takes a DataFrame of lines (a ``value`` text column plus any
locating columns such as ``book_path``) and returns a DataFrame. Words are
extracted in the JVM (see :mod:`tallyfit.functions.words`) and every count is
a partial aggregate followed by one shuffle on its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfit.functions import words as W
from tallyfit.operators.counting import count_by, top_k, top_k_per_group


def word_order():
    """Most frequent first, ties by word ascending in code-point order."""
    return [F.col("count").desc(), F.col("word").asc()]

# A Python-style white-space character: \s, the separators \x1c-\x1f, NEL
# and every Unicode space, line or paragraph separator.
_BLANK_LINE = r"^[\s\x{1c}-\x{1f}\x{85}\p{Z}]+$"


def words(lines: DataFrame, mode: str = "ascii_prefix", keep=(), text_col: str = "value") -> DataFrame:
    """One row per word occurrence, with the ``keep`` columns of its line."""
    return W.tokenize(lines, text_col, mode, keep)


def word_counts(lines: DataFrame, mode: str = "ascii_prefix", by=()) -> DataFrame:
    """``word``, ``count`` (per ``by`` group if given)."""
    return count_by(words(lines, mode, keep=by), [*by, "word"])


def top_words(counts: DataFrame, k: int = 40) -> DataFrame:
    """``rank``, ``word``, ``count`` of the ``k`` most frequent words, ties by word."""
    return top_k(counts, k, word_order()).select("rank", "word", "count")


def top_words_per_group(counts: DataFrame, group: str, k: int = 40) -> DataFrame:
    return top_k_per_group(counts, [group], k, word_order()).select(group, "rank", "word", "count")


def word_tokens(lines: DataFrame, keep=("book_path", "line_no")) -> DataFrame:
    """One row per ASCII-prefix word with its token position in the line.

    Tokens are numbered from 0 along the single-space cut, empty tokens
    included, so the position is the number of spaces before the token."""
    tokens = lines.select(*keep, F.posexplode(W.space_tokens("value")).alias("token_no", "token"))
    return (tokens.select(*keep, F.col("token_no").cast("int"), W.ascii_prefix("token").alias("word"))
                  .where(F.col("word") != ""))


def bigram_counts(lines: DataFrame) -> DataFrame:
    """``first``, ``second``, ``count`` of consecutive ASCII-prefix words of a line."""
    words = lines.select(W.ascii_prefix_words("value").alias("w"))
    n = F.greatest(F.size("w") - 1, F.lit(0))
    # Pair every word with the next one by zipping the list with itself shifted by one.
    pairs = words.select(F.explode(F.arrays_zip(F.slice("w", 1, n).alias("first"),
                                                F.slice("w", 2, n).alias("second"))).alias("p"))
    return count_by(pairs.select("p.first", "p.second"), ["first", "second"])


def phrase_hashes(lines: DataFrame, group: str, order: str, size: int = 5, block: int = 1000) -> DataFrame:
    """The distinct runs of ``size`` consecutive Unicode words of every group, across its lines in ``order``: ``group, phrase`` (a 64-bit hash).

    ``order`` is the number of a line; lines equal in group and number count once. Every
    ``block`` numbers form a block, so that a long text is spread over tasks, and each block gets the
    next blocks' first words, which its last runs may reach into. The result is partitioned by phrase."""
    # A struct also equals itself in a join where its group or number is null.
    at = F.struct(F.col(group).alias("group"), F.floor(F.col(order) / block).alias("n")).alias("_block")
    dealt = lines.where("value is not null").select(at, order, "value").repartition("_block")
    once = dealt.dropDuplicates(["_block", order])
    blocks = once.groupBy("_block").agg(F.sort_array(F.collect_list(F.struct(order, "value")))["value"].alias("_lines"))

    worded = F.slice(F.filter("_lines", lambda line: line.rlike(r"\p{L}")), 1, size - 1)
    first = F.slice(F.flatten(F.transform(worded, W.unicode_words)), 1, size - 1)
    later = Window.partitionBy("_block.group").orderBy("_block.n")
    # A block with words has at least one, so the next size - 1 of them are enough.
    following = [F.coalesce(F.lead("_first", i).over(later), F.array().cast("array<string>")) for i in range(1, max(size, 2))]
    heads = blocks.select("_block", first.alias("_first")).where(F.size("_first") > 0).select("_block", F.slice(F.flatten(F.array(*following)), 1, size - 1).alias("_next"))

    texts = blocks.join(heads, "_block").select(F.col("_block.group").alias(group), F.flatten(F.transform("_lines", W.unicode_words)).alias("_own"), "_next")
    texts = texts.select(group, F.size("_own").alias("_starts"), F.concat("_own", "_next").alias("_words"))
    last = F.least("_starts", F.size("_words") - size + 1)
    runs = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice("_words", i, size)))
    return texts.select(group, F.explode(F.when(last > 0, F.array_distinct(runs))).alias("phrase")).repartition("phrase").distinct()


def vocabulary_per_group(lines: DataFrame, group: str) -> DataFrame:
    """Per group: ``lines``, ``words`` (occurrences) and ``distinct_words``.

    Groups whose lines hold no word still get a row. ``posexplode_outer``
    gives every line exactly one row with position 0 or null, which counts
    the lines in the same two aggregates that count the words."""
    exploded = lines.select(group, F.posexplode_outer(W.ascii_prefix_words("value")).alias("pos", "word"))
    per_word = exploded.groupBy(group, "word").agg(
        F.count("word").alias("n"),
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("line_starts"))
    return per_word.groupBy(group).agg(
        F.sum("line_starts").cast("bigint").alias("lines"),
        F.sum("n").cast("bigint").alias("words"),
        F.count("word").cast("bigint").alias("distinct_words"))


def document_frequency(lines: DataFrame, group: str, docs_col: str = "books") -> DataFrame:
    """Per word: the number of groups (documents) holding it and its total count."""
    per_doc = count_by(words(lines, keep=[group]), ["word", group])
    return per_doc.groupBy("word").agg(F.count(F.lit(1)).alias(docs_col), F.sum("count").cast("bigint").alias("count"))


def word_length_histogram(lines: DataFrame) -> DataFrame:
    """Per word length in characters: ``occurrences`` and ``distinct_words``."""
    counts = word_counts(lines)
    return counts.groupBy(F.length("word").cast("int").alias("length")).agg(
        F.sum("count").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("distinct_words"))


def truncated_words(lines: DataFrame) -> DataFrame:
    """Unicode words holding a character outside a-z, with their counts and what
    the ASCII-prefix rule keeps of them."""
    counts = word_counts(lines, mode="unicode")
    return (counts.where(F.col("word").rlike("[^a-z]"))
                  .select("word", "count", W.ascii_run("word").alias("ascii_prefix")))


def line_profile(lines: DataFrame, group: str) -> DataFrame:
    """Per group: ``lines``, ``empty_lines``, ``blank_lines`` (non-empty, white space
    only), ``form_feed_lines``, ``cr_lines`` (ending in CR) and ``max_chars``
    (longest line in code points)."""
    v = F.col("value")
    return lines.groupBy(group).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(v == "").alias("empty_lines"),
        F.count_if((v != "") & v.rlike(_BLANK_LINE)).alias("blank_lines"),
        F.count_if(F.instr(v, "\f") > 0).alias("form_feed_lines"),
        F.count_if(v.endswith("\r")).alias("cr_lines"),
        F.max(F.length(v)).cast("int").alias("max_chars"))


def glob_to_regex(pattern: str) -> str:
    """Anchored regular expression for a path glob: ``*`` is any run of characters
    other than ``/``, ``?`` one such character, ``**`` any run including ``/``;
    everything else is literal."""
    out, i = [], 0
    while i < len(pattern):
        ch = pattern[i]
        if pattern.startswith("**", i):
            out.append(".*")
            i += 2
            continue
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append("\\Q" + ch + "\\E" if not ch.isalnum() else ch)
        i += 1
    return "^" + "".join(out) + "$"


def glob_filter(df: DataFrame, path_col: str, pattern: str) -> DataFrame:
    """Rows whose whole ``path_col`` matches the glob ``pattern`` (case-sensitive)."""
    return df.where(F.col(path_col).rlike(glob_to_regex(pattern)))
