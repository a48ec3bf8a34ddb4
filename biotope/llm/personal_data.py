"""Personal data in documents: fixed patterns, and identifiers found by their context.

Patterns find e-mail addresses, IP addresses, card and phone numbers. These
finds then serve as seeds: the words beside them are lexical patterns, and other
number-like tokens beside the same words may be identifiers too. A word that
mostly stands beside plain text, such as "of", tells nothing and is no pattern.
Patterns and tokens form a graph in which trust spreads step by step: a word is
trusted if most tokens beside it are, and a token as much as the better of the
words before and after it. What is trusted enough in the end counts as found.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biotope.session import stored

KINDS = ("email", "ip", "card", "phone", "context")
#: Each attempt starts where a run of fitting characters starts or the last find ended,
#: and never gives characters back, so long runs take linear time.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: Tokens that may be identifiers: groups of digits with single separators, or a word with a digit.
TOKEN = (
    r"(?<![A-Za-z0-9._%+@/-])(?=[A-Za-z._%+@/-]*+[0-9])"
    r"(?:\+?[0-9]++(?:[ ./-][0-9]++(?![A-Za-z_%+@]))++|\+?[A-Za-z0-9]++(?:[._%+@/-]++[A-Za-z0-9]++)*+)"
)
SHORTEST_TOKEN = 6

PIECE = "struct<kind:int,value:string,gap:int,left:string,right:string>"
#: Characters beside a token that are searched for its neighbours.
REACH = 40
STEPS = 3
#: Tokens without any trust that each pattern is assumed to have seen besides its own.
DOUBT = 2.0
TRUSTED = 0.7
#: Share of a word's occurrences that have to stand beside a token for the word to be a pattern.
SPECIFIC = 0.1


def _pieces(text: Column, number: int, pattern: str) -> Column:
    """Finds of a pattern in text order: ``kind``, ``value``, ``gap`` (characters since
    the find before) and, for tokens, the nearest words ``left`` and ``right``."""
    gaps = F.split(text, pattern, -1)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sides = F.arrays_zip(values.alias("value"), gaps.alias("before"), F.slice(gaps, 2, 1 << 30).alias("after"))
    none = F.lit(None).cast("string")
    is_token = KINDS[number] == "context"
    made = F.transform(
        F.filter(sides, lambda s: s["value"].isNotNull()),
        lambda s: F.struct(
            F.lit(number).alias("kind"),
            s["value"].alias("value"),
            F.length(s["before"]).alias("gap"),
            (F.lower(F.regexp_extract(F.right(s["before"], F.lit(REACH)), r"(\S+)\s*$", 1)) if is_token else none).alias("left"),
            (F.lower(F.regexp_extract(F.left(s["after"], F.lit(REACH)), r"^\S*\s+(\S+)", 1)) if is_token else none).alias("right"),
        ),
    )
    return F.when(text.rlike(pattern), made).otherwise(F.expr(f"cast(array() as array<{PIECE}>)"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid() -> Column:
    """Whether a find keeps its kind's rules."""
    value, kind = F.col("value"), F.col("kind")
    digits = F.length(_digits(value))
    low = F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(r"^(?:|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    card = digits.between(12, 19) & F.call_function("luhn_check", _digits(value))
    return F.when(kind == 1, low).when(kind == 2, card).when(kind == 3, digits.between(9, 15)).when(kind == 4, F.length(value) >= SHORTEST_TOKEN).otherwise(True)


def _spans(finds: DataFrame) -> DataFrame:
    """One row per valid find, with ``start`` and ``end`` in code points, and for
    tokens whether a fixed pattern has found them too (``seed``)."""
    each = finds.select("row", F.posexplode("pieces").alias("at", "piece")).select("row", "at", "piece.*")
    so_far = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    each = each.withColumn("end", end).withColumn("start", F.col("end") - F.length("value")).where(_valid())
    order = Window.partitionBy("row").orderBy("start", "kind")
    fixed = F.col("kind") < 4
    earlier = F.max(F.when(fixed, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, 0)) > F.col("start")
    later = F.min(F.when(fixed, F.col("start"))).over(order.rowsBetween(0, Window.unboundedFollowing)) < F.col("end")
    seed = F.coalesce(earlier, F.lit(False)) | F.coalesce(later, F.lit(False))
    return each.select("row", "kind", "start", "end", F.lower("value").alias("value"), "left", "right", seed.alias("seed"))


def trusted_tokens(tokens: DataFrame, word_counts: DataFrame, steps: int = STEPS) -> DataFrame:
    """Tokens that become trusted by their contexts, as the column ``value``.

    Takes ``value``, ``left``, ``right`` and ``seed`` (whether a pattern found
    it), and how often (``times``) each ``word`` occurs anywhere. Repeated rows
    count once for trust, so copies of a document add none.
    """
    sides = F.explode(F.array(*(F.struct(F.lit(side).alias("side"), F.col(side).alias("word")) for side in ("left", "right"))))
    edges = tokens.select("value", "seed", sides.alias("p")).where("p.word <> ''").groupBy("value", "p.side", "p.word")
    edges = stored(edges.agg(F.max("seed").alias("seed"), F.count("*").alias("n")), "context_edges")
    # A word beside fewer tokens can't be trusted enough, whatever they are.
    patterns = edges.groupBy("side", "word").agg(F.sum("n").alias("beside"), F.count("*").alias("tokens"))
    patterns = patterns.where(F.col("tokens") >= TRUSTED * (F.col("tokens") + DOUBT)).join(word_counts, "word")
    patterns = stored(patterns.where(F.col("beside") >= SPECIFIC * F.col("times")).select("side", "word"), "patterns")
    edges = stored(edges.join(patterns, ["side", "word"]).select("value", "side", "word", "seed"), "pattern_edges")

    trust = edges.groupBy("value").agg(F.max("seed").alias("seed")).withColumn("trust", F.col("seed").cast("double"))
    for _ in range(steps):
        beside = edges.select("value", "side", "word").join(trust, "value").groupBy("side", "word")
        words = stored(beside.agg((F.sum("trust") / (F.count("trust") + DOUBT)).alias("word_trust")), "pattern_trust")
        reached = edges.join(words, ["side", "word"]).groupBy("value").agg(F.max("seed").alias("seed"), F.max("word_trust").alias("reached"))
        trust = stored(reached.select("value", "seed", F.when(F.col("seed"), 1.0).otherwise(F.col("reached")).alias("trust")), "token_trust")
    return trust.where(~F.col("seed") & (F.col("trust") >= TRUSTED)).select("value")


def _named(found: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in every document.

    Takes ``doc_id`` and ``text``; other columns are ignored and NULL counts as
    the empty text, which has none. Returns per input row the number of finds of
    each pattern (``n_email``, ``n_ip``, ``n_card``, ``n_phone``) and by context
    (``n_context``), all ``spans`` as ``kind:start:end`` in code points, and
    ``base_sha256`` over the patterns' spans alone, to compare runs.
    """
    text = F.coalesce("text", F.lit(""))
    pieces = F.concat(*(_pieces(F.col("text"), i, pattern) for i, pattern in enumerate((EMAIL, IP, CARD, PHONE, TOKEN))))
    finds = documents.select("doc_id", text.alias("text")).select("doc_id", pieces.alias("pieces"))
    finds = stored(finds.withColumn("row", F.monotonically_increasing_id()), "pattern_finds")
    spans = stored(_spans(finds), "spans")

    tokens = spans.where("kind = 4")
    word_counts = documents.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("word")).groupBy("word").agg(F.count("*").alias("times"))
    by_context = tokens.where("not seed").join(trusted_tokens(tokens, word_counts), "value").select("row", "start", "kind", "end")
    found = spans.where("kind < 4").select("row", "start", "kind", "end").union(by_context)
    found = found.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("found"))
    every = F.coalesce("found", F.expr("cast(array() as array<struct<start:bigint,kind:int,end:bigint>>)"))
    out = finds.select("row", "doc_id").join(found, "row", "left").select("doc_id", every.alias("found"))

    def count(number: int) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == number)).cast("long")

    return out.select(
        "doc_id",
        *(count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)),
        F.sha2(_named(F.filter("found", lambda s: s["kind"] < 4)), 256).alias("base_sha256"),
        _named(F.col("found")).alias("spans"),
    )
