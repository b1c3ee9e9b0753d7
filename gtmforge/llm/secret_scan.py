"""Finding secrets in texts: known forms, and tokens that look random.

Passwords in assignments, access keys and long hexadecimal strings are found by
their form.  Beyond them, any long token may be a key.  A battery of tests asks
how well its characters agree with a random draw from the alphabet of its
encoding: whether all symbols are about equally frequent (chi-squared), whether
high and low symbols alternate as often as by chance (runs), and whether
neighbours are unrelated (serial correlation).  Ordinary words and paths fail
these tests clearly, but short tokens less so; each length therefore has a
threshold of its own, set by an estimate of how many of the tokens above it
would be ordinary ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gtmforge.llm.documents import table
from gtmforge.session import cut_lineage

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Secrets with a form of their own, in the order in which spans at one place are listed.
FORMS = {"assign": ASSIGNED, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
MIN_ASSIGNED = 6
# Tokens that are tested for randomness.
TOKEN = "[A-Za-z0-9+/_-]{20,}={0,2}"
# Encodings by their symbols, the smallest alphabet first; the last one takes every token.
HEX = "0123456789abcdef"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
SPAN = "array<struct<start:int,end:int,match:string>>"
BINS = 50


def located(text: Column, pattern: str) -> Column:
    """``start, end, match`` of all matches from the left, in code points with the end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    before = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.char_length(pair["before"])
        end = start + F.char_length(pair["found"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(F.struct(
            start.alias("start"), end.alias("end"), pair["found"].alias("match")))).alias("spans"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.aggregate(F.arrays_zip(before.alias("before"), found.alias("found")), start, add, lambda done: done["spans"])


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _tail(z: Column) -> Column:
    """The share of a normal distribution farther out than ``z`` on either side, by a logistic approximation."""
    away = F.least(F.abs(z), F.lit(8.0))
    return F.lit(2.0) / (F.lit(1.0) + F.exp(away * 1.5976 + F.pow(away, F.lit(3.0)) * 0.07056))


def randomness(tokens: Column) -> Column:
    """``start, end, symbols, length, p`` of each token: ``p`` is small if its characters are not a random draw."""
    def encoded(t: Column) -> Column:
        bare = F.translate(F.translate(t["match"], "=", ""), "-_", "+/")
        alphabet = (F.when(bare.rlike("^([0-9a-f]+|[0-9A-F]+)$"), F.lit(HEX))
                    .when(bare.rlike("^[A-Z2-7]+$"), F.lit(BASE32)).otherwise(F.lit(BASE64)))
        return F.struct(t["start"].alias("start"), t["end"].alias("end"), alphabet.alias("alphabet"),
                        F.when(alphabet == HEX, F.lower(bare)).otherwise(bare).alias("token"))

    def counted(t: Column) -> Column:
        length = F.length(t["token"])
        return F.struct(
            t["start"].alias("start"), t["end"].alias("end"), F.length(t["alphabet"]).cast("double").alias("k"),
            length.cast("double").alias("n"),
            F.transform(F.sequence(F.lit(1), F.length(t["alphabet"])), lambda i: F.pow(length - F.length(F.replace(
                t["token"], F.substring(t["alphabet"], i, F.lit(1)), F.lit(""))), F.lit(2.0))).alias("squares"),
            # Symbols as places from the middle of the alphabet.
            F.transform(F.sequence(F.lit(1), length), lambda i: F.instr(
                t["alphabet"], F.substring(t["token"], i, F.lit(1))) - (F.length(t["alphabet"]) + 1) / 2.0).alias("places"))

    def scored(t: Column) -> Column:
        k, n = t["k"], t["n"]
        pairs = F.zip_with(F.slice(t["places"], F.lit(1), (n - 1).cast("int")),
                           F.slice(t["places"], F.lit(2), (n - 1).cast("int")), lambda a, b: a * b)
        uniform = _total(t["squares"]) * k / n - n
        spread = F.lit(2.0) / ((k - 1) * 9)
        changes = F.size(F.filter(pairs, lambda x: x < 0))
        return F.struct(
            t["start"].alias("start"), t["end"].alias("end"), k.cast("int").alias("symbols"), n.cast("int").alias("length"),
            _tail((F.pow(F.greatest(uniform, F.lit(0.0)) / (k - 1), F.lit(1 / 3)) - 1 + spread) / F.sqrt(spread)).alias("a"),
            _tail((changes * 2 - n + 1) / F.sqrt(n - 1)).alias("b"),
            _tail(_total(pairs) * 12 / (k * k - 1) / F.sqrt(n - 1)).alias("c"))

    def combined(t: Column) -> Column:
        # Fisher's method: the logarithms of three independent p-values add up to a chi-squared value.
        x = -F.log(t["a"] * t["b"] * t["c"])
        return F.struct(*[t[f].alias(f) for f in ("start", "end", "symbols", "length")],
                        (F.exp(-x) * (x * x / 2 + x + 1)).alias("p"))
    for step in (encoded, counted, scored, combined):
        tokens = F.transform(tokens, step)
    return tokens


def _scale(length: Column) -> Column:
    return F.floor(F.log2(length)).cast("int")


def thresholds(tokens: DataFrame, false_share: float = 0.05) -> DataFrame:
    """``symbols, scale, least``: the least ``p`` at which tokens of that encoding and length count as random.

    The p-values of random tokens are spread evenly, those of ordinary ones lie
    near 0.  So twice the tokens above one half estimates the random ones, and
    what exceeds their even share above a threshold is ordinary.  The threshold
    is the smallest that keeps this excess within ``false_share``.  There is a
    row for each encoding and power of two of the length, whatever the input.
    """
    group = ["symbols", "scale"]
    bins = tokens.groupBy(*group, F.least(F.floor(F.col("p") * BINS), F.lit(BINS - 1)).alias("bin")).count()
    above = Window.partitionBy(*group).orderBy(F.desc("bin"))
    random = F.sum(F.when(F.col("bin") >= BINS // 2, F.col("count")).otherwise(0)).over(Window.partitionBy(*group)) * 2
    bins = bins.withColumns({"taken": F.sum("count").over(above), "random": random})
    even = F.col("random") * (1 - F.col("bin") / BINS)
    return (bins.where((F.col("random") > 0) & (F.col("taken") - even <= F.col("taken") * false_share + F.sqrt(even)))
            .groupBy(*group).agg((F.min("bin") / BINS).alias("least")))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then kind in the order of ``FORMS``."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan(docs: DataFrame, false_share: float = 0.05) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base, spans`` for each row of ``doc_id, text``.

    ``base`` lists the spans of known forms, ``spans`` these and the random
    tokens beside them (kind ``random``), as ``kind:start:end`` joined by
    commas.  A null or empty text has none; repeated rows give repeated results;
    other columns are ignored.  Texts are read once.  Only counts of p-values by
    encoding, length and bin meet to set the thresholds.
    """
    text = F.coalesce("text", F.lit(""))
    spans = {kind: located(text, pattern) for kind, pattern in FORMS.items()}
    spans["assign"] = F.filter(spans["assign"], lambda s: F.length(F.regexp_extract(s["match"], ASSIGNED, 2)) >= MIN_ASSIGNED)

    def labelled(found: Column, place: int, kind: str) -> Column:
        return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("place"),
                                                     s["end"].alias("end"), F.lit(kind).alias("kind")))
    known = docs.select("doc_id", *[labelled(s, i, kind).alias(kind) for i, (kind, s) in enumerate(spans.items())],
                        located(text, TOKEN).alias("tokens"))
    known = known.withColumn("known", F.concat(*FORMS))
    beside = F.filter("tokens", lambda t: ~F.exists("known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])))
    known = cut_lineage(known.select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in FORMS], "known",
                                     randomness(beside).alias("tokens")))
    tokens = known.select(F.explode("tokens").alias("t")).select("t.symbols", _scale(F.col("t.length")).alias("scale"), "t.p")
    least = thresholds(tokens, false_share).agg(F.map_from_entries(F.collect_list(F.struct(
        F.struct("symbols", "scale"), "least"))).alias("least"))
    random = F.filter("tokens", lambda t: t["p"] >= F.element_at(F.col("least"), F.struct(
        t["symbols"].alias("symbols"), _scale(t["length"]).alias("scale"))))
    return known.withColumn("least", least.scalar()).select(
        "doc_id", *[f"n_{kind}" for kind in FORMS], _listed(F.col("known")).alias("base"),
        _listed(F.concat("known", labelled(random, len(FORMS), "random"))).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every text of ``documents``, with a hash of those of known forms."""
    found = scan(table(spark, folder, "documents"))
    return found.select("doc_id", *[f"n_{kind}" for kind in FORMS], F.sha2("base", 256).alias("base_sha256"), "spans")
