"""Clean documents line by line, then reject those that lost too much or were poor from the start.

Everything here is built-in Spark expressions: no shuffle, and no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Runs of white space between words.
SPACE = "[ \\x09-\\x0D]+"
#: Phrases of page furniture, in lower case.
BOILERPLATE = ("javascript", "cookie policy", "use of cookies", "uses cookies", "privacy policy", "terms of use",
               "terms of service", "all rights reserved", "subscribe to our newsletter", "lorem ipsum")
#: A whole line that only leads elsewhere on a site.
NAVIGATION = ("^\\s*(home|menu|next|previous|back|back to top|read more|click here|"
              "share|log ?in|sign ?up|search|skip to content)\\s*[»›>.!]*\\s*$")
#: Menu separators between words, of which two make a finding, and doubled marks (shouting, decoration), of which three do.
SEPARATOR, DOUBLED = "\\s[|»›>•·](?=\\s|$)", "([!?*#$%&])\\1+"
#: A line fails if it has a finding for every so many words, or for fewer.
WORDS_EACH = 50
#: A short line without any of these is a heading or a fragment.
PUNCTUATION = "[.!?…。！？;:,]"
#: Words from which a line needs no punctuation.
LONG_LINE = 12
#: Bits that a position takes in a packed window hash.
_PLACE_BITS = 27


def line_passes(line: Column) -> Column:
    """Whether a line with words is text: punctuated or long, and not full of decoration, navigation or boilerplate.

    Findings are weighed against the line's words, so one phrase fails a short line, but not a
    paragraph that mentions it.
    """
    lower = F.lower(line)
    count = lambda pattern: F.regexp_count(lower, F.lit(pattern))
    findings = count("|".join(BOILERPLATE)) + count(NAVIGATION) + F.floor(count(SEPARATOR) / 2) + F.floor(count(DOUBLED) / 3)
    n_words = F.size(F.split(F.trim(line), SPACE))
    return (F.rlike(line, F.lit(PUNCTUATION)) | (n_words >= LONG_LINE)) & (findings * WORDS_EACH < n_words)


def _repeated(docs: DataFrame, words: str, out: str, size: int = 5) -> DataFrame:
    """Add ``out``: words that lie in a ``size``-word window found twice or more in the same row.

    Windows are compared by 64-bit hashes. Hashes cut to make room for a position find the
    repeats by one sort; if cutting joined two different windows, which the count of full
    hashes tells, full hashes are sorted together with their positions instead.
    """
    mask = (1 << _PLACE_BITS) - 1
    docs = docs.withColumn("_w", F.transform(words, lambda w: F.xxhash64(w)))
    docs = docs.withColumn("_h", F.when(F.size("_w") >= size, F.transform(
        F.slice("_w", 1, F.greatest(F.size("_w") - (size - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, *(F.get("_w", i + k) for k in range(1, size))))))
    docs = docs.withColumn("_h", F.when(F.size(F.array_distinct("_h")) < F.size("_h"), F.col("_h")))

    def twins(array: str, same) -> Column:
        """Elements of a sorted array that equal a neighbour."""
        near = lambda x, y: F.coalesce(same(x) == same(y), F.lit(False))
        return F.filter(array, lambda x, i: near(x, F.get(array, i + 1)) | ((i > 0) & near(x, F.get(array, F.greatest(i - 1, F.lit(0))))))

    docs = docs.withColumns({"_s": F.sort_array("_h"), "_p": F.sort_array(F.transform(
        "_h", lambda h, i: h.bitwiseAND(F.lit(~mask)).bitwiseOR(i.cast("long"))))})
    docs = docs.withColumns({"_s": twins("_s", lambda x: x), "_p": twins("_p", lambda x: F.shiftright(x, _PLACE_BITS))})
    docs = docs.withColumn("_q", F.when(F.size("_p") > F.size("_s"), F.sort_array(
        F.transform("_h", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    places = F.when(F.col("_q").isNull(), F.transform("_p", lambda p: p.bitwiseAND(F.lit(mask)))).otherwise(
        F.transform(twins("_q", lambda x: x.h), lambda x: x.i.cast("long")))
    docs = docs.withColumn("_p", F.sort_array(places))
    covered = F.aggregate(F.transform("_p", lambda p, i: F.least(F.lit(size), F.coalesce(F.get("_p", i + 1) - p, F.lit(size)))),
                          F.lit(0).cast("long"), lambda n, x: n + x)
    return docs.withColumn(out, F.coalesce(covered, F.lit(0).cast("long"))).drop("_w", "_h", "_s", "_p", "_q")


def judge_lines(docs: DataFrame, text_col: str = "text", least_words: int = 10, most_repeated: int = 20,
                most_lost: int = 50) -> DataFrame:
    """Add counts, the cleaned text and the verdict to each document.

    Adds ``_n_words``, ``_word_chars``, ``_n_symbols``, ``_n_dup_lines``, ``_n_repeat_words``
    (long), ``_base_failed`` and ``_kept`` (boolean), and ``_clean`` (the lines that pass, or
    the text itself if all do). A document fails at once with fewer than ``least_words`` words
    or over ``most_repeated`` per cent of them in repeated five-word windows; it is also
    rejected if the removed lines held over ``most_lost`` per cent of its words' characters.
    NULL and empty texts have no words and fail. Other columns pass through; none may have one
    of the added names.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    has_word = lambda line: F.rlike(line, F.lit("[^ \\x09-\\x0D]"))
    docs = docs.withColumns({"_words": F.array_remove(F.split(text, SPACE), ""),
                             "_lines": F.filter(F.split(text, "\n"), has_word)})
    docs = _repeated(docs, "_words", "_n_repeat_words")
    docs = docs.withColumns({
        "_n_words": F.size("_words").cast("long"),
        "_word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "_n_symbols": (F.char_length(text) - F.char_length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).cast("long"),
        "_n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_good": F.filter("_lines", line_passes)})
    length = lambda lines: F.char_length(F.regexp_replace(F.array_join(lines, ""), SPACE, ""))
    base = (F.col("_n_words") < least_words) | (100 * F.col("_n_repeat_words") > most_repeated * F.col("_n_words"))
    whole = F.size("_good") == F.size("_lines")
    docs = docs.withColumns({"_base_failed": base, "_clean": F.when(whole, F.col(text_col)).otherwise(F.array_join("_good", "\n")),
                             "_kept": ~base & (whole | (100 * length("_good") >= (100 - most_lost) * F.col("_word_chars")))})
    return docs.drop("_words", "_lines", "_good")


def clean_documents(docs: DataFrame) -> DataFrame:
    """Documents that pass, with their failed lines removed; ``n_chars`` follows, where there is one."""
    # a filter would be pushed below the counts and compute them again for each word
    judged = judge_lines(docs).withColumn("_clean", F.explode(F.when(F.col("_kept"), F.array("_clean"))))
    new = {"text": F.col("_clean")} | ({"n_chars": F.when(F.col("_clean") != F.col("text"), F.char_length("_clean").cast("long"))
                                        .otherwise(F.col("n_chars"))} if "n_chars" in docs.columns else {})
    return judged.withColumns(new).select(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether the line rules keep it."""
    judged = judge_lines(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return judged.select("doc_id", *(F.col(f"_{c}").alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")))
