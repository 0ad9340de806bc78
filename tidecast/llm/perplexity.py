"""Quality rules: repetition rules, and perplexity bands under an n-gram model of each language.

The model is an interpolated modified Kneser-Ney model over the bytes of the text. Its n-grams reach from one word into the
next, so it knows spelling, word endings and which kinds of words follow each other. Spark counts the n-grams of all
different texts and turns the counts into probabilities with joins, so the model may grow with the corpus. A model of
proven size goes to every task as sorted arrays; a larger one stays where it is, and the texts' n-grams are joined to it.

The cross-entropies of a language's different texts set its band: text far below them repeats itself, text far above them
is not written in that language, or not in its order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm.common_keys import join_by_key
from tidecast.session import cut_lineage, scratch_path

ORDER = 5
# An n-gram's key holds its bytes in the low bits and a number of its language above them.
_GRAM_BITS = 8 * ORDER
_LANG_MASK = (1 << 63 - _GRAM_BITS) - 1
# N-grams of a model that goes to every task: 12 bytes each.
MODEL_LIMIT = 8_000_000
# A language's band reaches so many times as far from the median as the 5th and 95th percentiles do.
BAND_WIDTH = 2.5
# Scores of texts that are much shorter than this many bytes scatter by chance, and count as nearer to the median.
STEADY_BYTES = 1000
# N-grams that are counted at once.
_BLOCK = 4 << 20
_SPACES = " \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
REPEAT_WORDS = 5
MAX_REPEAT_PERCENT = 20


def _framed(text: str) -> bytes:
    return b"\n" * (ORDER - 1) + text.encode() + b"\n"


def _grams(data: bytes) -> np.ndarray:
    """The numbers of all n-grams: their bytes read as one big-endian integer."""
    raw = np.frombuffer(data, dtype=np.uint8).astype(np.int64)
    out = np.zeros(max(0, len(raw) - ORDER + 1), dtype=np.int64)
    for k in range(ORDER):
        out = (out << 8) | raw[k:k + len(out)]
    return out


def _lang_number(lang_col: str) -> Column:
    """A number for each language; null is a language of its own."""
    return F.xxhash64(F.col(lang_col).cast("string")).bitwiseAND(_LANG_MASK)


def _texts(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """All different texts with their language's number. Null counts as empty."""
    return docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), _lang_number(lang_col).alias("lang")).distinct()


def count_ngrams(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """How often each language's different texts hold each n-gram: ``key``, ``n``.

    Copies count once, or a text with many copies would seem to repeat itself.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[np.ndarray]] = defaultdict(list)
        held: dict[int, int] = defaultdict(int)

        def counted(lang: int) -> pa.RecordBatch:
            grams, n = np.unique(np.concatenate(waiting.pop(lang)), return_counts=True)
            held[lang] = 0
            return pa.RecordBatch.from_arrays([pa.array(grams | (lang << _GRAM_BITS)), pa.array(n, pa.int64())], ["key", "n"])

        for batch in batches:
            for text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                waiting[lang].append(_grams(_framed(text)))
                held[lang] += len(waiting[lang][-1])
                if held[lang] >= _BLOCK:
                    yield counted(lang)
        for lang in list(waiting):
            yield counted(lang)

    return _texts(docs, text_col, lang_col).mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _ending(key: Column, order: int) -> Column:
    """The key of an n-gram's last ``order`` bytes."""
    lang = F.shiftleft(F.shiftright(key, _GRAM_BITS), _GRAM_BITS)
    return lang.bitwiseOR(key.bitwiseAND((1 << 8 * order) - 1))


def discounts(n: list[int]) -> list[float]:
    """What counts of 1, 2 and more lose, from how many n-grams have a count of 1, 2, 3 and 4."""
    if not all(n):
        return [0.5, 0.5, 0.5]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)]


def model_probabilities(counts: DataFrame) -> DataFrame:
    """The Kneser-Ney model of the counted n-grams: ``key``, ``n``, ``p`` and ``held_out_p``.

    ``p`` is the probability of the last byte after the others. ``held_out_p`` is the same for the texts that were counted: an
    n-gram that occurs once is known from the scored text alone, so it gets what an unseen one would. So do its endings
    and its context if only this n-gram holds them.
    """
    levels = {ORDER: counts.select("key", F.col("n").alias("c"))}
    for order in range(ORDER - 1, 0, -1):
        # A shorter n-gram counts by how many different bytes it follows.
        levels[order] = levels[order + 1].groupBy(_ending(F.col("key"), order).alias("key")).agg(F.count("*").alias("c"))
    few = [F.count_if(F.col("c") == k).alias(f"n{k}") for k in (1, 2, 3, 4)]
    sizes = {order: list(levels[order].agg(*few).head()) for order in levels}
    model = None
    for order in range(1, ORDER + 1):
        one, two, more = discounts(sizes[order])
        cut = F.when(F.col("c") == 1, one).when(F.col("c") == 2, two).otherwise(more)
        context = Window.partitionBy(F.shiftright("key", 8))
        level = levels[order].withColumn("cut", cut).select(
            "key", "c", "cut", F.sum("c").over(context).alias("total"), F.sum("cut").over(context).alias("left"))
        if model is None:
            level = level.withColumns({"shorter": F.lit(1 / 256), "shorter_held_out": F.lit(1 / 256)})
        else:
            shorter = model.select(F.col("key").alias("ending"), F.col("p").alias("shorter"), F.col("held_out_p").alias("shorter_held_out"))
            level = level.join(shorter, _ending(F.col("key"), order - 1) == F.col("ending"))
        weight = F.col("left") / F.col("total")
        p = (F.col("c") - F.col("cut")) / F.col("total") + weight * F.col("shorter")
        unseen = F.when(F.col("total") == 1, 1).otherwise(weight) * F.col("shorter_held_out")
        model = level.select("key", F.col("c").alias("n"), p.alias("p"), F.when(F.col("c") == 1, unseen).otherwise(p).alias("held_out_p"))
    return model


def with_cross_entropy(docs: DataFrame, model: DataFrame, limit: int = MODEL_LIMIT) -> DataFrame:
    """Add ``cross_entropy`` to ``text``, ``lang_number`` and other columns: mean negative log probability of a byte, in nats.

    The model must have counted these texts. One of at most ``limit`` n-grams goes to every task.
    """
    logs = model.select("key", "n", F.log("held_out_p").cast("float").alias("log"))
    if logs.count() <= limit:
        table = logs.select("key", "log").toArrow().sort_by("key")
        shared = docs.sparkSession.sparkContext.broadcast((table["key"].to_numpy(), table["log"].to_numpy()))

        @F.arrow_udf("double")
        def scored(texts: pa.Array, langs: pa.Array) -> pa.Array:
            keys, values = shared.value
            found = (np.searchsorted(keys, _grams(_framed(t)) | (n << _GRAM_BITS)) for t, n in zip(texts.to_pylist(), langs.to_pylist()))
            return pa.array([-float(values[at].mean(dtype=np.float64)) for at in found], pa.float64())

        return docs.withColumn("cross_entropy", scored("text", "lang_number"))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for score_key, text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                grams, times = np.unique(_grams(_framed(text)), return_counts=True)
                columns = [pa.array(np.full(len(grams), score_key)), pa.array(grams | (lang << _GRAM_BITS)), pa.array(times, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["score_key", "key", "times"])

    keyed = docs.withColumn("score_key", F.xxhash64("text", "lang_number"))
    texts = keyed.groupBy("score_key").agg(F.count("*").alias("copies"))
    held = keyed.select("score_key", "text", "lang_number").distinct().mapInArrow(listed, "score_key long, key long, times long")
    sums = join_by_key(held, logs, "key", "n").groupBy("score_key").agg((-F.sum(F.col("times") * F.col("log")) / F.sum("times")).alias("cross_entropy"))
    return join_by_key(keyed, cut_lineage(sums.join(texts, "score_key")), "score_key", "copies").drop("score_key")


def repeated_words(words: list[bytes]) -> int:
    """Words inside runs of REPEAT_WORDS words that occur twice or more, the first occurrence included."""
    if len(words) <= REPEAT_WORDS:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], dtype=np.uint64)
    n = len(ids) - REPEAT_WORDS + 1
    runs = np.zeros(n, dtype=np.uint64)
    for k in range(REPEAT_WORDS):
        # An odd multiplier and a shift spread each word's number over 64 bits before the next is added.
        runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + ids[k:k + n]
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    if not same.any():
        return 0
    marks = np.zeros(len(ids) + 1, dtype=np.int64)
    twice = np.union1d(order[1:][same], order[:-1][same])
    np.add.at(marks, twice, 1)
    np.add.at(marks, twice + REPEAT_WORDS, -1)
    return int((np.cumsum(marks[:-1]) > 0).sum())


def text_measures(text: str) -> dict[str, int | bool]:
    """Counts of words, of their characters, of symbols, of repeated lines and words, and the rules' verdict."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeats = repeated_words(words)
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(map(text.count, _SPACES)),
        "n_symbols": len(data) - len(data.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeats,
        "base_failed": len(words) < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * len(words),
    }


MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"


def _measured_type() -> pa.DataType:
    kinds = {"long": pa.int64(), "boolean": pa.bool_()}
    return pa.struct([(name, kinds[kind]) for name, kind in (part.split() for part in MEASURES.split(", "))])


def _measured(texts: pa.Array) -> pa.Array:
    return pa.array([text_measures(text) for text in texts.to_pylist()], _measured_type())


def score_bands(scores: DataFrame, width: float = BAND_WIDTH) -> DataFrame:
    """Each language's ``median`` score and the ``lowest`` and ``highest`` accepted distance from it.

    ``scores`` has ``lang_number``, ``text_key``, ``n_bytes`` and ``cross_entropy``. Copies count once. Scores are
    rounded, so a language has few different ones and its percentiles are exact.
    """
    different = scores.filter("n_bytes > 0").distinct()
    medians = different.groupBy("lang_number").agg(F.percentile(F.round("cross_entropy", 3), F.lit(0.5)).alias("median"))
    marks = F.percentile(F.round(score_distance(), 3), F.array(F.lit(0.05), F.lit(0.95)))
    reach = different.join(F.broadcast(medians), "lang_number").groupBy("lang_number", "median").agg(marks.alias("marks"))
    # Rounding must not put a text outside the band that it sets by itself.
    return reach.select("lang_number", "median", (F.col("marks")[0] * width - 0.001).alias("lowest"), (F.col("marks")[1] * width + 0.001).alias("highest"))


def score_distance() -> Column:
    """How far ``cross_entropy`` lies from ``median``; a short text of ``n_bytes`` counts as nearer."""
    return (F.col("cross_entropy") - F.col("median")) * F.sqrt(F.col("n_bytes") / (F.col("n_bytes") + STEADY_BYTES))


def rate_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", width: float = BAND_WIDTH,
                 keep: list[str] | None = None, model_limit: int = MODEL_LIMIT) -> DataFrame:
    """Add ``quality``: a struct of the text's measures, its cross-entropy and ``kept``.

    A text is kept when it has MIN_WORDS words, repeats few of them, and its cross-entropy lies in the band of
    its language, which ``width`` widens. A null language is a language of its own. Null and empty texts have no
    words and no cross-entropy, and are not kept. An input column named ``quality`` is replaced. ``keep`` names the columns
    to return beside it, all by default; scored rows are written to the shared folder once, so leave the text out if you can.
    """
    columns = [c for c in keep or docs.columns if c != "quality"]
    model = cut_lineage(model_probabilities(cut_lineage(count_ngrams(docs, text_col, lang_col))))
    # The input's columns go into a struct, where their names cannot clash with those used here.
    texts = docs.select(F.struct(*columns).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), _lang_number(lang_col).alias("lang_number"))
    path = scratch_path(docs.sparkSession, "quality")
    with_cross_entropy(texts, model, model_limit).select(
        "doc", "lang_number", F.xxhash64("text").alias("text_key"), F.octet_length("text").alias("n_bytes"),
        "cross_entropy", F.arrow_udf(_measured, MEASURES)("text").alias("measures")).write.parquet(path)
    scored = docs.sparkSession.read.parquet(path)
    bands = score_bands(scored.select("lang_number", "text_key", "n_bytes", "cross_entropy"), width)
    in_band = F.coalesce(score_distance().between(F.col("lowest"), F.col("highest")), F.lit(False))
    measures = [F.col(f"measures.{part.split()[0]}") for part in MEASURES.split(", ")]
    cross_entropy = F.when(F.col("n_bytes") > 0, F.col("cross_entropy")).alias("cross_entropy")
    quality = F.struct(*measures, cross_entropy, (~F.col("measures.base_failed") & in_band).alias("kept"))
    return scored.join(F.broadcast(bands), "lang_number", "left").select("doc.*", quality.alias("quality"))
