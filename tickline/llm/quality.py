"""Quality filter: fixed rules, then how much a text resembles trusted text.

A text is hashed into buckets of single words and word pairs.  Two multinomial
distributions over the buckets are estimated, one from trusted documents and
one from the whole corpus.  A document's score is the mean log-likelihood ratio
of its n-grams between the two, so length plays no part.  Documents are rejected
if they score below nearly all trusted ones.  Every text, trusted or not, is
scored by trusted texts other than itself.

A few insults hardly move such a mean.  Toxic texts are told by the mere presence
of words that texts labelled as toxic hold far more often than trusted ones.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.llm.tables import stored

#: The characters that separate words, and those counted as symbols.
SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

#: The columns that the filter adds.
FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score", "kept"]

#: Buckets are the leading bits of a 64-bit n-gram hash.
BUCKET_BITS = 14

#: Bits of the filter that finds labelled documents, and how many of them one row of it holds.
FILTER_BITS, ROW_BITS = 1 << 26, 1 << 15

#: A word marks toxic texts if so many of them, and this share of them, hold it, and so many times the share of trusted texts.
MARKED_TEXTS, MARKED_SHARE, MARKED_RATIO = 5, 0.02, 10


@dataclass(frozen=True)
class QualityRules:
    """Thresholds of the filter.

    ``min_words`` and ``max_repeat_percent`` are fixed rules.  ``trusted_loss`` is
    the share of trusted documents that may score too low to be kept, which sets
    the least score for all documents.  A text is toxic if the log-likelihood
    ratios of the marked words in it, each counted once, add up to ``toxic_from``.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    trusted_loss: float = 0.005
    toxic_from: float = 5.0


def _having(text: Column, characters: str, then: Column, otherwise: Column) -> Column:
    """``then`` for texts with any of ``characters``, which are rare, so that the others are only scanned."""
    return F.when(text.rlike("[" + characters + "]"), then).otherwise(otherwise)


def _parts(text: Column) -> Column:
    """The text cut at every single white space, so with an empty part between two of them."""
    plain = F.replace(text, F.lit("\n"), F.lit(" "))
    return F.split(_having(plain, SPACE[1:], F.translate(plain, SPACE, " " * len(SPACE)), plain), " ")


def _neighbours(left: str, right: str, distance: int) -> Column:
    """Hash of each entry of ``left`` with the entry of ``right`` that lies ``distance`` further on."""
    n = F.greatest(F.size(right) - distance, F.lit(0))
    return F.zip_with(F.slice(left, 1, n), F.slice(right, distance + 1, n), lambda a, b: F.xxhash64(a, b))


def _ngrams(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with ``_parts`` and the hashes of words (``_one``) and of neighbouring words (``_two``)."""
    docs = docs.withColumn("_parts", _parts(F.coalesce(F.col(text), F.lit(""))))
    docs = docs.withColumn("_one", F.array_remove(F.transform("_parts", lambda w: F.xxhash64(w)), F.xxhash64(F.lit(""))))
    return docs.withColumn("_two", _neighbours("_one", "_one", 1)).withColumn("_fold", _fold(text))


def _bucket(ngram: Column) -> Column:
    return F.shiftrightunsigned(ngram, 64 - BUCKET_BITS).cast("int")


def _fold(text: str) -> Column:
    """The half, 0 or 1, that a text falls into; copies share theirs."""
    return F.pmod(F.xxhash64(F.coalesce(F.col(text), F.lit(""))), F.lit(2)).cast("int")


def likely_among(docs: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is in ``keys``, and few others.

    Keys are hashed to the bits of a filter of 8 MB, which every task gets, however many keys there are.
    """
    # as text, since the hash of a number depends on its type
    bit = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(FILTER_BITS))
    place = {"_row": F.floor(bit / ROW_BITS), "_bit": bit % ROW_BITS}
    filled = keys.select(key).withColumns(place).groupBy("_row").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.substring("_bits", F.floor(F.col("_bit") / 8).cast("int") + 1, F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (F.col("_bit") % 8).cast("int")) == 1
    return docs.withColumns(place).join(F.broadcast(filled), "_row").where(is_set).select(*docs.columns)


def labelled_texts(docs: DataFrame, trusted: DataFrame, toxic: DataFrame | None, key: str, text: str) -> DataFrame:
    """The texts of all trusted and toxic documents, with ``_trusted`` and ``_toxic`` (1 or null).

    They are stored, since several passes read them.  Other texts are left out
    before the join, so they are never shuffled.
    """
    mark = lambda keys, *marks: keys.select(key, *(F.lit(m).cast("int").alias(c) for c, m in zip(("_trusted", "_toxic"), marks)))
    marks = mark(trusted, 1, None)
    if toxic is not None:
        marks = marks.unionByName(mark(toxic, None, 1))
    marks = marks.where(F.col(key).isNotNull()).groupBy(key).agg(F.max("_trusted").alias("_trusted"), F.max("_toxic").alias("_toxic"))
    texts = likely_among(docs.select(key, text), marks, key)
    # always in sorted order: labels may be too many to hold, and their size is only guessed
    return stored(texts.join(marks.hint("merge"), key).select(text, "_trusted", "_toxic"), "labelled-texts")


def ngram_weights(docs: DataFrame, trusted: DataFrame, text: str) -> list[float]:
    """Log-likelihood ratio of each bucket between ``trusted`` documents and all documents.

    The first half of the list is for texts of fold 0 and comes from trusted
    texts of fold 1, the second the other way round.  So no text is ever
    compared with itself, and being trusted gains a text nothing.  The trusted
    distribution is mixed with that of the corpus in equal parts, so an n-gram
    that few trusted texts happen to lack weighs little.  Without trusted texts
    all ratios are 0.
    """
    ngrams = lambda some, fold: _ngrams(some.select(text), text).select(fold.alias("fold"), F.explode(F.concat("_one", "_two")).alias("ngram"))
    counts = (
        ngrams(docs, F.lit(None).cast("int"))
        .unionByName(ngrams(trusted, F.col("_fold")))
        .groupBy(_bucket(F.col("ngram")).alias("bucket"))
        .agg(F.count(F.when(F.col("fold").isNull(), 1)).alias("raw"), *(F.count(F.when(F.col("fold") == 1 - k, 1)).alias(f"other{k}") for k in (0, 1)))
        .collect()
    )
    size = 1 << BUCKET_BITS
    weights = [0.0] * (2 * size)
    raw_total = sum(r.raw for r in counts)
    for k in (0, 1):
        total = sum(r[f"other{k}"] for r in counts)
        for r in counts if total else []:
            weights[k * size + r.bucket] = math.log((r[f"other{k}"] / total * raw_total / r.raw + 1) / 2)
    return weights


def _score(weights: list[float]) -> Column:
    """Mean weight of a text's n-grams, 0 if it has none."""
    # one text literal, which the optimizer folds into an array of numbers
    weight = F.split(F.lit(",".join(f"{w:.6g}" for w in weights)), ",").cast("array<double>")
    first = F.shiftleft(F.col("_fold"), BUCKET_BITS)
    total = F.aggregate(F.concat("_one", "_two"), F.lit(0.0), lambda a, ngram: a + F.get(weight, first + _bucket(ngram)))
    return F.when(F.size("_one") > 0, total / (F.size("_one") + F.size("_two"))).otherwise(0.0)


def least_score(trusted: DataFrame, text: str, weights: list[float], rules: QualityRules) -> float:
    """The score that all but a share of ``rules.trusted_loss`` of ``trusted`` documents reach.

    The fewer trusted texts there are, the less they tell how low others may
    score, so an allowance is taken off that shrinks as their number grows.
    """
    known = _ngrams(trusted.select(text), text).where(F.size("_one") >= rules.min_words)
    found, n = known.agg(F.percentile_approx(_score(weights), [rules.trusted_loss, 0.5], 100_000), F.count("*")).first()
    return found[0] - 3 * (found[1] - found[0]) / math.sqrt(n) - 1 / n if found else 0.0


def _plain_words(text: Column) -> Column:
    """The distinct words of a text in lower case, without the marks around them."""
    return F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"))


def toxic_words(known: DataFrame, text: str) -> dict[str, float]:
    """Words that mark toxic texts, each with its log-likelihood ratio between toxic and trusted ones.

    ``known`` holds ``labelled_texts``.  A text that is both counts as toxic.
    """
    known = known.select(text, F.coalesce("_toxic", F.lit(0)).alias("_toxic"))
    texts = {r["_toxic"]: r["count"] for r in known.groupBy("_toxic").count().collect()}
    if len(texts) < 2:
        return {}
    words = known.select("_toxic", F.explode(_plain_words(F.col(text))).alias("word")).where("word <> ''")
    counts = words.groupBy("word").agg(F.sum("_toxic").alias("toxic"), F.sum(1 - F.col("_toxic")).alias("trusted"))
    ratio = F.col("toxic") / texts[1] / ((F.col("trusted") + 1) / texts[0])
    marked = counts.where((F.col("toxic") >= max(MARKED_TEXTS, MARKED_SHARE * texts[1])) & (ratio >= MARKED_RATIO))
    return {r.word: r.weight for r in marked.select("word", F.log(ratio).alias("weight")).collect()}


def _toxicity(text: Column, words: dict[str, float]) -> Column:
    """Sum of the weights of those ``words`` that a text holds."""
    if not words:
        return F.lit(0.0)
    # text literals, which the optimizer folds into arrays
    names = F.split(F.lit(" ".join(words)), " ")
    weights = F.split(F.lit(" ".join(f"{w:.6g}" for w in words.values())), " ").cast("array<double>")
    present = F.array_intersect(_plain_words(text), names)
    return F.aggregate(present, F.lit(0.0), lambda a, word: a + F.get(weights, (F.array_position(names, word) - 1).cast("int")))


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside 5-word windows that occur twice or more in the text."""
    docs = docs.withColumn("_four", _neighbours("_two", "_two", 2))
    docs = docs.withColumn("_windows", _neighbours("_four", "_one", REPEAT_WINDOW - 1))
    # only texts with a repeated window are sorted: equal windows then lie side by side
    some = F.size(F.array_distinct("_windows")) < F.size("_windows")
    docs = docs.withColumn("_sorted", F.when(some, F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda a, b: F.coalesce(F.get("_sorted", a)["h"] == F.get("_sorted", b)["h"], F.lit(False))
    starts = F.filter("_sorted", lambda x, k: same(k, k - 1) | same(k, k + 1))
    docs = docs.withColumn("_starts", F.array_sort(F.transform(starts, lambda x: x["i"])))
    fresh = F.transform("_starts", lambda s, k: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get("_starts", k + 1) - s, F.lit(REPEAT_WINDOW))))
    return docs.withColumn("n_repeat_words", F.coalesce(F.aggregate(fresh, F.lit(0).cast("long"), lambda a, x: a + x), F.lit(0).cast("long")))


def rate_quality(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", rules: QualityRules = QualityRules(), toxic: DataFrame | None = None) -> DataFrame:
    """``docs`` with its quality figures and verdict; every row stays.

    Added columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``score`` and ``kept``.  They replace
    columns of the same names.  A null text counts as empty; it has no words,
    so it fails the fixed rules.  ``trusted`` holds keys of trusted documents;
    if none is known, every score is 0 and the fixed rules decide.  ``toxic``
    holds keys of documents known as toxic; with it, texts with their typical
    words are not kept either.
    """
    known = labelled_texts(docs, trusted, toxic, key, text)
    insults = toxic_words(known, text) if toxic is not None else {}
    good = known.where("_trusted = 1")
    weights = ngram_weights(docs, good, text)
    least = least_score(good, text, weights, rules)
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    symbols = _having(content, SYMBOLS, F.length(content) - F.length(F.translate(content, SYMBOLS, "")), F.lit(0))
    rated = _repeated_words(_ngrams(docs, text)).withColumn("_lines", lines)
    rated = rated.withColumns(
        {
            "n_words": F.size("_one").cast("long"),
            "word_chars": (F.length(content) - F.size("_parts") + 1).cast("long"),
            "n_symbols": symbols.cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "score": _score(weights),
        }
    )
    failed = (F.col("n_words") < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"))
    rated = rated.withColumn("base_failed", failed)
    rated = rated.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least) & (_toxicity(content, insults) < rules.toxic_from))
    # a generator, since the optimizer would copy all of the above into every filter on its results
    return rated.select(*(c for c in docs.columns if c not in FIGURES), F.inline(F.array(F.struct(*FIGURES))))
