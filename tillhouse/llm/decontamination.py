"""Finds benchmark questions inside documents, also with other numbers, names or units.

Numbers, capitalised names and units of measure are replaced by a placeholder
of their type, which turns a question into a template. A document contains a
question if it has nearly all of the question's five-word template windows.
The values behind the placeholders must then correspond: if "Ann" became
"Tom" once, it must be "Tom" nearly everywhere. That keeps re-worded
parameters and leaves texts that only look alike in form. Each stretch of a
document where the question may stand is judged by itself, so neither common
phrases elsewhere nor a second version of the question speak against it.
Windows are also compared with their names as plain words, so that a copy in
lower case or in capitals is found.

All documents' windows are tested against a bitmap of the benchmark's window
hashes where they are, so only the few that may match are shuffled to the
join. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.columns import let, stored

WINDOW_WORDS = 5
MIN_OVERLAP = 0.8
MIN_CONSISTENCY = 0.8
# Windows with fewer literal words say nothing about a question.
MIN_LITERAL_WORDS = 2
# With fewer different literal words, a question with other values is a statement like any other:
# "Berlin is the capital of Germany" has the form of "What is the capital of France".
MIN_LITERALS_TO_CHANGE = 8

NUMBER, NAME, UNIT = 1, 2, 3
# Words that are measured in, in lower case.
UNITS = (
    "mm", "cm", "km", "mg", "kg", "ml", "meter", "meters", "metre", "metres", "mile", "miles", "foot", "feet",
    "inch", "inches", "gram", "grams", "pound", "pounds", "ton", "tons", "liter", "liters", "litre", "litres",
    "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months",
    "year", "years", "dollar", "dollars", "cent", "cents", "euro", "euros", "percent", "degree", "degrees",
)
# Thai, Lao, Burmese, Khmer, Japanese and Chinese letters: these scripts put no spaces between words.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
# Numbers, single letters of those scripts, words of all others.
TOKEN = (
    r"\p{N}+(?:[.,:/]\p{N}+)*"
    rf"|[\p{{L}}&&[{UNSPACED}]]\p{{M}}*"
    rf"|\p{{L}}[\p{{L}}\p{{M}}&&[^{UNSPACED}]]*"
)
# In a short question the signs between numbers matter as well.
TOKEN_OR_SIGN = TOKEN + r"|[\p{Sm}\p{Sc}*/%^-]"

# 64-bit words of the bitmap: 32 bits for each benchmark window, within these sizes.
MIN_BITMAP, MAX_BITMAP = 1 << 12, 1 << 16


def plain_code(word: Column) -> Column:
    """The type of a number or unit; a hash of any other word regardless of case."""
    lower = F.lower(word)
    return (
        F.when(F.substring(word, 1, 1).between("0", "9"), F.lit(NUMBER).cast("bigint"))
        .when(lower.isin(*UNITS), F.lit(UNIT).cast("bigint"))
        .otherwise(F.xxhash64(lower))
    )


def is_name(word: Column) -> Column:
    first = F.substring(word, 1, 1)
    return (first != F.lower(first)) & (word != F.upper(word))


def is_slot(code: Column) -> Column:
    return code.between(NUMBER, UNIT)


def template_windows(text: Column, keep) -> Column:
    """Structs (hash, at, tokens, codes) of a text's template windows that pass ``keep(hash)``.

    A window with names has two hashes: one with placeholders for them, and
    one of the names themselves, which a copy in other letter case shares.
    """

    def windows(tokens: Column, codes: Column, hashed: Column) -> Column:
        hashes = F.transform(
            F.slice(hashed, F.lit(1), F.size(hashed) - (WINDOW_WORDS - 1)),
            lambda c, i: F.xxhash64(c, *[F.get(hashed, i + n) for n in range(1, WINDOW_WORDS)]),
        )
        kept = F.transform(
            hashes,
            lambda h, i: F.when(
                keep(h),
                F.struct(
                    h.alias("hash"),
                    i.alias("at"),
                    F.slice(tokens, i + 1, F.lit(WINDOW_WORDS)).alias("tokens"),
                    F.slice(codes, i + 1, F.lit(WINDOW_WORDS)).alias("codes"),
                ),
            ),
        )
        return F.filter(kept, lambda w: w.isNotNull())

    def both(tokens: Column, plain: Column) -> Column:
        codes = F.transform(plain, lambda c, i: F.when(is_name(F.get(tokens, i)), F.lit(NAME).cast("bigint")).otherwise(c))
        return let(codes, lambda c: F.array_distinct(F.concat(windows(tokens, c, c), windows(tokens, c, plain))))

    tokens = F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))
    return let(
        tokens,
        lambda t: F.when(F.size(t) >= WINDOW_WORDS, let(F.transform(t, plain_code), lambda p: both(t, p))),
    )


def bit_positions(h: Column, n_words: int) -> list[tuple[Column, Column]]:
    """Two places (word, bit) of a hash in a bitmap of ``n_words`` 64-bit words."""
    return [
        (F.shiftrightunsigned(h, low + 6).bitwiseAND(F.lit(n_words - 1)).cast("int"), F.shiftrightunsigned(h, low).bitwiseAND(F.lit(63)).cast("int"))
        for low in (0, 32)
    ]


def membership_test(hashes: DataFrame):
    """A test of whether a hash may be among ``hashes``: never wrong when it says no.

    The bitmap's size is bounded, whatever the size of the benchmark.
    """
    wanted = 32 * max(1, hashes.count()) // 64
    n_words = min(MAX_BITMAP, max(MIN_BITMAP, 1 << wanted.bit_length()))
    places = F.explode(F.array(*[F.struct(w.alias("word"), b.alias("bit")) for w, b in bit_positions(F.col("hash"), n_words)]))
    filled = (
        hashes.select(places.alias("p"))
        .groupBy("p.word")
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("p.bit"))).alias("bits"))
    )
    bitmap = [0] * n_words
    for row in filled.collect():
        bitmap[row["word"]] = row["bits"]
    literal = F.split(F.lit(",".join(map(str, bitmap))), ",").cast("array<bigint>")

    def may_contain(h: Column) -> Column:
        (word1, bit1), (word2, bit2) = bit_positions(h, n_words)
        return (F.getbit(F.get(literal, word1), bit1) == 1) & (F.getbit(F.get(literal, word2), bit2) == 1)

    return may_contain


def occurrences(matches: DataFrame) -> DataFrame:
    """Put each window match into the places of the document where its item may stand.

    A match says where the item would begin. Places are half as long as the
    item and overlap by half, so beginnings that differ by a few inserted or
    missing words share one, and a second copy of the item lies in another.
    The whole document is a place too, for items that are spread over it. At
    one place, each item window keeps the match that most others line up with.
    """
    source = ["doc_id", "text_hash", "item_id"]
    match = F.struct("item_at", "codes", "item_tokens", "doc_tokens")
    step = F.greatest(F.lit(1), F.floor(F.col("item_length") / 4))
    nth = F.floor((F.col("doc_at") - F.col("item_at")) / step)
    return (
        matches.groupBy(*source, nth.alias("nth"), (F.col("doc_at") - F.col("item_at")).alias("begin"))
        .agg(F.collect_set(match).alias("line"))
        .select(*source, "begin", "line", F.explode(F.array("nth", F.col("nth") + 1, F.lit(None).cast("bigint"))).alias("place"))
        .select(*source, "place", "begin", F.size("line").alias("in_line"), F.explode("line").alias("m"))
        .groupBy(*source, "place", "m.item_at")
        .agg(F.max_by("m", F.struct("in_line", -F.col("begin"))).alias("m"))
        .select(*source, "place", "m.*")
    )


def exact_copies(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Rows (doc_id, item_id) of the items whose exact words, numbers and signs stand in a document.

    Both tables have an id and a ``text``. Letter case and punctuation do not
    count. Only places that start like some item are compared in full.
    """
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(TOKEN_OR_SIGN), F.lit(0))
    wanted = stored(
        items.select("item_id", tokens.alias("t"))
        .where(F.size("t") > 0)
        .select("item_id", F.size("t").alias("n"), F.xxhash64(F.get("t", F.lit(0))).alias("first"), F.xxhash64("t").alias("hash")),
        "short_items",
    )
    lengths = sorted(r["n"] for r in wanted.select("n").distinct().collect())
    if not lengths:
        ids = StructType([docs.schema["doc_id"], wanted.schema["item_id"]])
        return docs.sparkSession.createDataFrame([], ids)
    may_start = membership_test(wanted.select(F.col("first").alias("hash")).distinct())
    may_match = membership_test(wanted.select("hash").distinct())

    def sequences(t: Column) -> Column:
        starts = F.filter(F.transform(t, lambda w, i: F.when(may_start(F.xxhash64(w)), i)), lambda i: i.isNotNull())
        fitting = lambda i: F.filter(F.array(*map(F.lit, lengths)), lambda n: i + n <= F.size(t))
        hashes = F.transform(starts, lambda i: F.transform(fitting(i), lambda n: F.xxhash64(F.slice(t, i + 1, n))))
        return F.array_distinct(F.filter(F.flatten(hashes), may_match))

    found = docs.select("doc_id", F.explode(let(tokens, sequences)).alias("hash"))
    return found.join(wanted, "hash").select("doc_id", "item_id").distinct()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document and benchmark item it contains.

    ``overlap`` is the share of the item's template windows found at the place
    that matches best, ``consistency`` the share of placeholder values that
    correspond there, and ``reparameterised`` tells whether any value differs
    from the item's; that takes an item with ``MIN_LITERALS_TO_CHANGE`` different
    literal words, others must have the item's own values. Items with under five
    words or hardly any literal words are found by their exact words and numbers
    only and count as one window. Scripts without spaces count by letter.
    Null and empty texts contain nothing. Rows that repeat an id count as one
    document or item. Only the named columns are read.
    """
    literals = F.size(F.filter("w.codes", lambda c: ~is_slot(c)))
    items = stored(
        benchmark.select(
            F.col(item_col).alias("item_id"),
            F.explode(template_windows(F.col(item_text_col), lambda h: F.lit(True))).alias("w"),
        )
        .where(literals >= MIN_LITERAL_WORDS)
        .select("item_id", F.col("w.hash").alias("hash"), F.col("w.at").alias("item_at"),
                F.col("w.tokens").alias("item_tokens"), F.col("w.codes").alias("codes")),
        "benchmark_windows",
    )
    literal_words = F.array_distinct(F.flatten(F.collect_set(F.filter("codes", lambda c: ~is_slot(c)))))
    sizes = items.groupBy("item_id").agg(
        F.countDistinct("item_at").alias("item_windows"),
        (F.max("item_at") + WINDOW_WORDS).alias("item_length"),
        F.size(literal_words).alias("item_literals"),
    )
    may_match = membership_test(items.select("hash").distinct())
    found = docs.select(
        F.col(id_col).alias("doc_id"),
        F.xxhash64(text_col).alias("text_hash"),
        F.explode(template_windows(F.col(text_col), may_match)).alias("w"),
    ).select("doc_id", "text_hash", F.col("w.hash").alias("hash"), F.col("w.at").alias("doc_at"), F.col("w.tokens").alias("doc_tokens"))
    matches = stored(found.join(items, "hash").join(sizes.select("item_id", "item_length"), "item_id"), "template_matches")
    placed = stored(occurrences(matches), "template_places")

    where = ["doc_id", "text_hash", "item_id", "place"]
    overlap = (
        placed.groupBy(*where)
        .agg(F.count(F.lit(1)).alias("matched_windows"))
        .join(sizes.drop("item_length"), "item_id")
        .withColumn("overlap", F.col("matched_windows") / F.col("item_windows"))
        .where(F.col("overlap") >= MIN_OVERLAP)
    )
    slots = F.filter(F.arrays_zip("codes", "item_tokens", "doc_tokens"), lambda s: is_slot(s["codes"]))
    values = (
        placed.select(*where, F.explode(slots).alias("s"))
        .groupBy(*where, F.lower("s.item_tokens").alias("item_value"), F.lower("s.doc_tokens").alias("doc_value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*where, "item_value")
        .agg(F.sum("n").alias("n"), F.max("n").alias("same"), F.max_by("doc_value", "n").alias("doc_value"))
        .groupBy(*[F.col(c).alias(f"slot_{c}") for c in where])
        .agg(
            (F.sum("same") / F.sum("n")).alias("consistency"),
            F.bool_or(F.col("item_value") != F.col("doc_value")).alias("reparameterised"),
        )
    )
    same_place = F.lit(True)
    for c in where:
        same_place = same_place & F.col(c).eqNullSafe(F.col(f"slot_{c}"))
    judged = (
        overlap.join(values, same_place, "left")
        .withColumn("consistency", F.coalesce("consistency", F.lit(1.0)))
        .withColumn("reparameterised", F.coalesce("reparameterised", F.lit(False)))
        .where(F.col("consistency") >= MIN_CONSISTENCY)
        .where(~F.col("reparameterised") | (F.col("item_literals") >= MIN_LITERALS_TO_CHANGE))
    )
    measures = ["matched_windows", "item_windows", "overlap", "consistency", "reparameterised"]
    best = F.struct("overlap", "consistency", ~F.col("reparameterised"))
    similar = judged.groupBy("doc_id", "item_id").agg(F.max_by(F.struct(*measures), best).alias("m")).select("doc_id", "item_id", "m.*")
    short = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).join(sizes, "item_id", "left_anti")
    one = F.lit(1).cast("bigint")
    return similar.unionByName(
        exact_copies(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), short).select(
            "doc_id", "item_id", one.alias("matched_windows"), one.alias("item_windows"),
            F.lit(1.0).alias("overlap"), F.lit(1.0).alias("consistency"), F.lit(False).alias("reparameterised"),
        )
    )
