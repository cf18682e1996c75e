"""People registered twice although a name or email is misspelled, by probabilistic record linkage.

Pairs that agree on enough are compared field by field. How much an agreement
is worth is learned from the records themselves: how often random pairs agree
is counted, and how often two records of one person do is estimated by
expectation maximisation. Both give each pair the probability that it is one
person (the Fellegi-Sunter model).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ("first_name", "last_name", "email", "phone", "city", "registration_date")
# Fields in which a few letters may differ, and how many.
SPELLED = {"first_name": 1, "last_name": 1, "email": 2}
MISSING, DIFFERENT, SIMILAR, EQUAL = -1, 0, 1, 2
# The last letters of an email's first part that make two records worth comparing.
EMAIL_TAIL = 10
# Random pairs are drawn among about this many records, each compared with about as many others as a group holds.
RANDOM_RECORDS, RANDOM_GROUP = 200_000, 20


def comparable(customers: DataFrame) -> DataFrame:
    """Distinct records with their fields in lower case and without white space at the edges; empty text is missing."""
    fields = [F.nullif(F.lower(F.trim(F.col(c).cast("string"))), F.lit("")).alias(c) for c in FIELDS]
    return customers.where(F.col("customer_id").isNotNull()).select("customer_id", *fields).distinct()


def agreement(field: str) -> Column:
    """How far the ``field`` of structs ``a`` and ``b`` agrees."""
    a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
    level = F.when(a.isNull() | b.isNull(), MISSING).when(a == b, EQUAL)
    if field in SPELLED:
        # The distance is -1 beyond the limit.
        level = level.when(F.levenshtein(a, b, SPELLED[field]) >= 0, SIMILAR)
    return level.otherwise(DIFFERENT)


def candidate_pairs(records: DataFrame) -> DataFrame:
    """Pairs of records (structs ``a`` and ``b``) that share a rare combination of values.

    Each of the four combinations survives a mistake in the other fields: first
    or last name with the date of registration, the phone, the end of the email.
    """
    name, domain = (F.split_part("email", F.lit("@"), F.lit(n)) for n in (1, 2))
    tail = F.when(F.length(name) >= EMAIL_TAIL, F.right(name, F.lit(EMAIL_TAIL)))
    date = F.col("registration_date")
    keys = [(F.col("first_name"), date), (F.col("last_name"), date), (F.col("phone"), F.lit("")), (tail, domain)]
    hashed = [F.when(x.isNotNull() & y.isNotNull(), F.xxhash64(F.lit(i), x, y)) for i, (x, y) in enumerate(keys)]
    placed = records.select(F.struct("*").alias("r"), F.explode(F.array_compact(F.array(*hashed))).alias("key"))
    return pairs_within(placed).distinct()


def pairs_within(placed: DataFrame) -> DataFrame:
    """All pairs of rows (r, key) with equal keys, the smaller id first."""
    number = [F.struct(F.col(f"{side}.customer_id").try_cast("decimal(38,0)"), F.col(f"{side}.customer_id")) for side in "ab"]
    left, right = (placed.select("key", F.col("r").alias(side)) for side in "ab")
    return left.join(right, "key").where(number[0] < number[1]).select("a", "b")


def pattern_counts(pairs: DataFrame) -> dict[tuple[int, ...], int]:
    """How many pairs agree in each way; there are at most a few thousand ways."""
    counted = pairs.select(*[agreement(f).alias(f) for f in FIELDS]).groupBy(*FIELDS).agg(F.count(F.lit(1)).alias("n"))
    return {tuple(row)[:-1]: row["n"] for row in counted.collect()}


def level_shares(patterns: dict[tuple[int, ...], float]) -> list[dict[int, float]]:
    """For each field, the share of pairs at each level among those that have both values."""
    shares = []
    for i, field in enumerate(FIELDS):
        levels = (DIFFERENT, SIMILAR, EQUAL) if field in SPELLED else (DIFFERENT, EQUAL)
        # Half a pair more at each level, as what was never seen is not impossible.
        weight = {level: 0.5 + sum(n for p, n in patterns.items() if p[i] == level) for level in levels}
        shares.append({level: w / sum(weight.values()) for level, w in weight.items()})
    return shares


def match_probabilities(
    candidates: dict[tuple[int, ...], int], random_pairs: dict[tuple[int, ...], int], n_records: int
) -> dict[tuple[int, ...], float]:
    """The probability that a pair is one person, for each way in which pairs agree."""
    unmatched = level_shares(random_pairs)
    matched = [{level: {DIFFERENT: 0.1, SIMILAR: 0.2, EQUAL: 0.7}[level] for level in levels} for levels in unmatched]
    all_pairs = max(1.0, n_records * (n_records - 1) / 2)
    matches, before = max(1.0, n_records / 100), 0.0
    probability: dict[tuple[int, ...], float] = {}
    while abs(matches - before) > 1e-6 * matches:
        prior = math.log(matches / all_pairs)
        for pattern in candidates:
            evidence = sum(math.log(matched[i][x] / unmatched[i][x]) for i, x in enumerate(pattern) if x != MISSING)
            probability[pattern] = 1 / (1 + math.exp(-max(-700.0, prior + evidence)))
        matched = level_shares({p: n * probability[p] for p, n in candidates.items()})
        before, matches = matches, max(1e-3, sum(n * probability[p] for p, n in candidates.items()))
    return probability


def probable_same_customer(customers: DataFrame, at_least: float = 0.5) -> DataFrame:
    """Pairs of records (customer_id, other_id) that are one person with a ``probability`` above ``at_least``."""
    records = comparable(customers)
    n_records = records.count()
    share = min(1.0, RANDOM_RECORDS / max(1, n_records))
    drawn = F.pmod(F.xxhash64("customer_id", F.lit("drawn")), F.lit(1 << 20)) < int(share * (1 << 20))
    group = F.pmod(F.xxhash64("customer_id", F.lit("group")), F.lit(max(1, int(n_records * share) // RANDOM_GROUP)))
    random_pairs = pairs_within(records.where(drawn).select(F.struct("*").alias("r"), group.alias("key")))
    pairs = candidate_pairs(records)
    found = match_probabilities(pattern_counts(pairs), pattern_counts(random_pairs), n_records)
    known = [(*pattern, p) for pattern, p in found.items() if p > at_least]
    table = customers.sparkSession.createDataFrame(known, ", ".join(f"{f} int" for f in FIELDS) + ", probability double")
    judged = pairs.select(F.col("a.customer_id").alias("customer_id"), F.col("b.customer_id").alias("other_id"), *[agreement(f).alias(f) for f in FIELDS])
    return (
        judged.join(table, list(FIELDS))
        .groupBy("customer_id", "other_id").agg(F.max("probability").alias("probability"))
    )


def linkage_shares(found: DataFrame, known: DataFrame, customers: DataFrame) -> DataFrame:
    """One row: which share of the ``known`` pairs was found, and which share of the pairs found is known.

    Pairs with equal emails or phones are left out of the second share, as
    they may be one person that nobody knew of.
    """
    same = ["customer_id", "other_id"]
    records = comparable(customers).select("customer_id", "email", "phone")
    other = records.select(*[F.col(c).alias(f"other_{c}") for c in ("email", "phone")], F.col("customer_id").alias("other_id"))
    marked = found.select(*same).join(known.select(*same, F.lit(1).alias("known")), same, "left").join(records, "customer_id").join(other, "other_id")
    obvious = F.coalesce(F.col("email") == F.col("other_email"), F.lit(False)) | F.coalesce(F.col("phone") == F.col("other_phone"), F.lit(False))
    return marked.agg(
        (F.count("known") / F.lit(max(1, known.count()))).alias("found_of_known"),
        (F.count(F.when(~obvious, F.col("known"))) / F.greatest(F.count(F.when(~obvious, F.lit(1))), F.lit(1))).alias("known_of_found"),
    )
