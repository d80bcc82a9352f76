"""Quality rules over whole documents, in DataFrame functions only.

Simple counts (symbols, repeated lines, repeated passages) reject the worst
texts. The rest are judged by how much likelier their words and word pairs are
under the distribution of trusted documents than under that of the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.text import word_hashes, words

#: Hash buckets of the two multinomials: their size on the driver is fixed.
BUCKETS = 1 << 14
#: Trusted documents that the target distribution is taken from, at most.
TRUSTED = 20_000
#: Words of a window that counts as repeated when found twice in a text.
WINDOW = 8
SYMBOLS = "#*$%&|<>"
#: Documents whose mean log ratio is below this are rejected.
LEAST_RATIO = -0.1


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also inside a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(hashes: Column, window: int = WINDOW) -> Column:
    """Words inside windows of ``window`` words that a text holds twice or more.

    ``hashes`` are the word hashes. Windows are compared by 64-bit hashes; only
    texts that repeat a window sort theirs, so the cost is n log n at most.
    """
    count = F.size(hashes) - (window - 1)
    positions = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    windows = F.transform(positions, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(window))))

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda s: let(F.sort_array(F.filter(F.transform(s, lambda x, k: twice(s, x, k)), F.isnotnull)), spans))

    def twice(s: Column, x: Column, k: Column) -> Column:
        before = F.when(k > 0, F.get(s, k - 1)["h"])
        same = F.coalesce(x["h"] == before, F.lit(False)) | F.coalesce(x["h"] == F.get(s, k + 1)["h"], F.lit(False))
        return F.when(same, x["i"])

    def spans(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, k: F.least(F.lit(window), F.coalesce(F.get(starts, k + 1) - p, F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))


def base_metrics(text: Column) -> dict[str, Column]:
    """Counts over the whole text; all zero for a null one."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != "")
    return {
        "word_chars": F.char_length(F.array_join(words(text), "")).cast("long"),
        "n_symbols": (F.char_length(whole) - F.char_length(F.regexp_replace(whole, f"[{SYMBOLS}]+", ""))).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }


def bucket(*hashes: Column) -> Column:
    """The bucket of a word hash, or of a pair of them."""
    return (hashes[0] if len(hashes) == 1 else F.xxhash64(*hashes)).bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def buckets(hashes: Column) -> Column:
    """The bucket of every word and of every word with the next one; the last
    word pairs with the end of the text."""
    return F.concat(F.transform(hashes, lambda h: bucket(h)), F.transform(hashes, lambda h, i: bucket(h, F.get(hashes, i + 1))))


def mean_ratio(hashes: Column, ratios: Column) -> Column:
    """The mean of the ratios of all ``buckets``; 0 for a text without words."""
    each = F.transform(hashes, lambda h, i: F.get(ratios, bucket(h)) + F.get(ratios, bucket(h, F.get(hashes, i + 1))))
    return F.aggregate(each, F.lit(0.0), lambda total, x: total + x) / F.greatest(2 * F.size(hashes), F.lit(1))


def bucket_ratios(docs: DataFrame, trusted: DataFrame, id_col: str, text_col: str) -> list[float]:
    """Log ratio of trusted to corpus probability for each hash bucket.

    The corpus side counts every document; the trusted side counts those of
    ``trusted`` (one column of ids), ``TRUSTED`` at most, picked by hash, and
    leans towards the corpus where they are few.
    """
    sample = trusted.toDF("trusted_id").where("trusted_id is not null").distinct()
    sample = sample.orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(TRUSTED)
    rows = docs.select(F.col(id_col).alias("id"), let(word_hashes(F.col(text_col)), buckets).alias("buckets"))
    counts = (
        rows.join(F.broadcast(sample), F.col("id") == F.col("trusted_id"), "left")
        .select(F.col("trusted_id").isNotNull().cast("long").alias("trusted"), F.explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("corpus"), F.sum("trusted").alias("trusted"))
    )
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    whole = Window.partitionBy(F.lit(0))
    share = (F.col("corpus") + 1) / F.sum(F.col("corpus") + 1).over(whole)
    trusted_share = (F.col("trusted") + BUCKETS * share) / (F.sum("trusted").over(whole) + BUCKETS)
    ratio = F.log(trusted_share / share)
    table = every.join(counts, "bucket", "left").na.fill(0).select("bucket", ratio.alias("ratio"))
    return [row.ratio for row in table.orderBy("bucket").collect()]


def quality_rules(
    docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = LEAST_RATIO
) -> DataFrame:
    """Judge every document by counts and by its mean log-likelihood ratio.

    ``trusted`` is one column of document ids. Returns, per input row, ``id,
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    ratio, kept``. A document fails the base rules with fewer than 20 words or
    with over 30 % of its words in repeated passages; others are kept where the
    ratio, summed over words and pairs and divided by their number, is
    ``least`` or more. Null and empty texts count as no words and fail. Without
    trusted documents, every ratio is near 0 and only the base rules decide.
    """
    ratios = F.split(F.lit(",".join(f"{x:.6f}" for x in bucket_ratios(docs, trusted, id_col, text_col))), ",").cast("array<double>")
    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.select(
        "id",
        F.size(words(text)).cast("long").alias("n_words"),
        *(column.alias(name) for name, column in base_metrics(text).items()),
        let(F.transform(words(text), lambda w: F.xxhash64(w)), lambda h: repeated_words(h)).cast("long").alias("n_repeat_words"),
        let(word_hashes(text), lambda h: mean_ratio(h, ratios)).alias("ratio"),
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("ratio") >= least))
