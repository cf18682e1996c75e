"""Rule-based document quality: fixed floors plus robust multivariate outliers.

Every document is described by a few counts over its whole text. Fixed rules
reject texts that are too short or mostly repeat themselves. The rest are
compared with their peers: for each language and source, the minimum
covariance determinant (MCD) method estimates where ordinary documents lie
and how their statistics vary together, from the half that is most alike, so
that junk cannot shift the estimate. Estimates of small groups are drawn
towards those of their language. Documents far from that centre, by
Mahalanobis distance, are rejected.

Everything is built from Spark's own functions. A text never leaves its row
and only the few numbers describing it are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.columns import let, stored, words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Smallest standard deviation taken for each transformed statistic. Most clean
# texts have no symbol or repeated line at all; without a floor, one would do
# to be an outlier.
FEATURES = {
    "word_length": 0.15,
    "symbol_share": 0.25,
    "repeated_line_share": 0.1,
    "repeated_word_share": 0.1,
}
# Documents are counted in cells of this part of those deviations.
CELLS_PER_FLOOR = 8
CORE_SHARE = 0.5
# Makes the covariance of the central half of a normal sample of four statistics unbiased.
CORE_CONSISTENCY = 2.11
# An estimate has settled when a step shrinks the determinant of its covariance by less than this share.
SETTLED = 0.01
# How many documents of the same language the rest of that language counts for in a source's estimate.
PRIOR_DOCUMENTS = 50
# Squared distance beyond which a document is an outlier: about one clean text
# in 100,000 under a normal distribution of four statistics.
MAX_DISTANCE = 28.5


def repeated_window_words(word_list: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more.

    Each window becomes one 64-bit number: its hash above, its position below,
    with just as many position bits as the text needs. After sorting, equal
    windows are neighbours, so one pass finds them in n log n steps.
    """

    def covered(positions: Column) -> Column:
        steps = F.transform(
            positions, lambda x, i: F.least(F.coalesce(F.get(positions, i + 1) - x, F.lit(3)), F.lit(3))
        )
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, x: total + x)

    def count(w: Column, bits: Column) -> Column:
        packed = F.transform(
            F.slice(w, F.lit(1), F.size(w) - 2),
            lambda x, i: F.call_function(
                "shiftleft", F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)), bits
            ).bitwiseOR(i.cast("bigint")),
        )
        # Two packed numbers have the same hash if they differ in position bits only.
        limit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bits)

        def repeated(s: Column, limit: Column) -> Column:
            hits = F.filter(
                s,
                lambda x, i: (x.bitwiseXOR(F.get(s, i + 1)).between(0, limit - 1))
                | (x.bitwiseXOR(F.get(s, i - 1)).between(0, limit - 1)),
            )
            return F.sort_array(F.transform(hits, lambda x: x.bitwiseAND(limit - 1)))

        return let(
            let(F.sort_array(packed), lambda s: let(limit, lambda m: repeated(s, m))), covered
        )

    return F.when(
        F.size(word_list) >= 4,
        let(word_list, lambda w: let(F.length(F.bin(F.size(w))), lambda bits: count(w, bits))),
    ).otherwise(F.lit(0).cast("bigint"))


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts that describe a whole text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\x0b\x0c\r"))) > 0)
    return {
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint"),
        "n_dup_lines": let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("bigint")),
        "words": words(text),
    }


def with_statistics(
    docs: DataFrame, id_col: str, text_col: str, group_cols: tuple[str, ...]
) -> DataFrame:
    """One row of counts per document, with its grouping columns as text."""
    groups = [F.col(c).cast("string").alias(f"group_{i}") for i, c in enumerate(group_cols)]
    return (
        docs.select(F.col(id_col).alias("doc_id"), *groups, *[
            c.alias(name) for name, c in text_statistics(F.col(text_col)).items()
        ])
        .withColumn(
            "counts",
            F.struct(
                F.size("words").cast("bigint").alias("n_words"),
                F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
                repeated_window_words(F.col("words")).alias("n_repeat_words"),
            ),
        )
        .select("doc_id", *[f"group_{i}" for i in range(len(group_cols))],
                "counts.n_words", "counts.word_chars", "n_symbols", "n_dup_lines", "counts.n_repeat_words")
    )


def features(stats: DataFrame) -> DataFrame:
    """Add the transformed statistics ``x0``, ``x1``, ... in the order of ``FEATURES``."""
    n_words = F.greatest("n_words", F.lit(1))
    values = {
        "word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / n_words),
        "symbol_share": F.log1p(100 * F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
        "repeated_line_share": F.col("n_dup_lines") / n_words * 10,
        "repeated_word_share": F.col("n_repeat_words") / n_words,
    }
    return stats.select("*", *[values[name].alias(f"x{i}") for i, name in enumerate(FEATURES)])


def peer_names(depth: int) -> list[Column]:
    """The groups a document belongs to: all documents, those of its language, those of its language and source."""
    groups = [F.col(f"group_{i}") for i in range(depth)]
    return [F.concat(F.lit(f"{i} "), F.to_json(F.struct(*groups[:i])) if i else F.lit("")) for i in range(depth + 1)]


def count_cells(rows: DataFrame, floors: list[float], depth: int) -> DataFrame:
    """Count the documents of each group in small cells of their statistics, with exact sums and sums of products.

    Cells are so much smaller than the least spread assumed that it makes no
    difference whether a document or its cell is near a centre. Their number
    depends on how documents differ, not on how many there are.
    """
    p = len(floors)
    sums = [F.sum(f"x{i}").alias(f"s_{i}") for i in range(p)]
    products = [F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"q_{i}_{j}") for i in range(p) for j in range(i + 1)]
    return rows.groupBy(
        *[f"group_{i}" for i in range(depth)], *[F.round(F.col(f"x{i}") / floors[i] * CELLS_PER_FLOOR).alias(f"cell_{i}") for i in range(p)]
    ).agg(F.count(F.lit(1)).alias("n"), *sums, *products)


def cholesky(estimates: DataFrame, p: int) -> DataFrame:
    """Add the lower triangular factor ``l_i_j`` of the covariances ``c_i_j``."""
    for i in range(p):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            value = F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l_{j}_{j}")
            estimates = estimates.withColumn(f"l_{i}_{j}", value)
    return estimates


def with_distance(rows: DataFrame, estimates: DataFrame, p: int) -> DataFrame:
    """Add each row's squared Mahalanobis distance ``d2`` from the centre of its peers.

    Rows whose peers have no estimate get a null distance.
    """
    out = rows.join(estimates, "peer", "left")
    for i in range(p):
        rest = F.col(f"x{i}") - F.col(f"m_{i}")
        for k in range(i):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(f"y_{k}")
        out = out.withColumn(f"y_{i}", rest / F.col(f"l_{i}_{i}"))
    d2 = sum((F.col(f"y_{i}") * F.col(f"y_{i}") for i in range(1, p)), F.col("y_0") * F.col("y_0"))
    return out.withColumn("d2", d2).select(*rows.columns, "d2")


def starting_estimates(cells: DataFrame, floors: list[float]) -> DataFrame:
    """Each group's medians, and its median absolute deviations as spread."""
    p = range(len(floors))
    medians = cells.groupBy("peer").agg(*[F.percentile(f"x{i}", F.lit(0.5), F.col("n")).alias(f"m_{i}") for i in p])
    # For a normal distribution, 1.4826 median absolute deviations are one standard deviation.
    variance = [(F.percentile(F.abs(F.col(f"x{i}") - F.col(f"m_{i}")), F.lit(0.5), F.col("n")) * 1.4826) ** 2 + floors[i] ** 2 for i in p]
    return cells.join(medians, "peer").groupBy("peer").agg(
        *[F.first(f"m_{i}").alias(f"m_{i}") for i in p],
        *[(variance[i] if i == j else F.lit(0.0)).alias(f"c_{i}_{j}") for i in p for j in range(i + 1)],
    )


def core_estimates(cells: DataFrame, estimates: DataFrame, floors: list[float]) -> DataFrame:
    """One concentration step: centre and covariance of the ``CORE_SHARE`` of each group nearest to its present centre."""
    p = range(len(floors))
    near = with_distance(cells, cholesky(estimates, len(floors)), len(floors))
    cut = near.groupBy("peer").agg(F.percentile("d2", F.lit(CORE_SHARE), F.col("n")).alias("cut"))
    mean = [F.sum(f"s_{i}") / F.sum("n") for i in p]
    return near.join(cut, "peer").where(F.col("d2") <= F.col("cut")).groupBy("peer").agg(
        *[mean[i].alias(f"m_{i}") for i in p],
        *[
            (CORE_CONSISTENCY * (F.sum(f"q_{i}_{j}") / F.sum("n") - mean[i] * mean[j]) + F.lit(floors[i] ** 2 if i == j else 0.0)).alias(f"c_{i}_{j}")
            for i in p
            for j in range(i + 1)
        ],
    )


def minimum_covariance(cells: DataFrame, floors: list[float]) -> DataFrame:
    """Centre ``m_i`` and covariance ``c_i_j`` of the most alike ``CORE_SHARE`` of each group.

    Concentration steps never enlarge the determinant of the covariance. A group
    keeps its estimate once a step no longer makes it smaller by ``SETTLED``, so
    the steps come to an end: the determinant can't fall below that of the floors.
    """
    p = len(floors)

    def with_determinant(estimates: DataFrame) -> DataFrame:
        factor = cholesky(estimates, p)
        return factor.select(*estimates.columns, F.expr(" * ".join(f"l_{i}_{i} * l_{i}_{i}" for i in range(p))).alias("determinant"))

    best = stored(with_determinant(core_estimates(cells, starting_estimates(cells, floors), floors)), "covariance")
    while True:
        step = with_determinant(core_estimates(cells, best, floors))
        names = [c for c in step.columns if c != "peer"]
        smaller = F.col("new_determinant") < (1 - SETTLED) * F.col("determinant")
        compared = best.select("peer", *names).join(step.select("peer", *[F.col(c).alias(f"new_{c}") for c in names]), "peer")
        best = stored(
            compared.select("peer", *[F.when(smaller, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in names], smaller.alias("moved")),
            "covariance",
        )
        if best.where("moved").isEmpty():
            return best.drop("moved", "determinant")


def shrunk_estimates(groups: DataFrame, estimates: DataFrame, p: int, depth: int) -> DataFrame:
    """The estimate of each smallest group, drawn towards those of the wider groups it belongs to.

    The wider group counts like ``PRIOR_DOCUMENTS`` more documents, so it
    decides for groups of a few documents and hardly matters for large ones.
    """
    out = groups.join(estimates.withColumnRenamed("peer", "peer_0"), "peer_0")
    names = [c for c in estimates.columns if c != "peer"]
    for level in range(1, depth + 1):
        own = estimates.select(F.col("peer").alias(f"peer_{level}"), *[F.col(c).alias(f"own_{c}") for c in names])
        out = out.join(own, f"peer_{level}")
        share = F.col(f"n_{level}") / (F.col(f"n_{level}") + PRIOR_DOCUMENTS)

        def blend(c: str, share: Column = share) -> Column:
            return share * F.col(f"own_{c}") + (1 - share) * F.col(c)

        def apart(i: int) -> Column:
            return F.col(f"own_m_{i}") - F.col(f"m_{i}")

        between = {f"c_{i}_{j}": share * (1 - share) * apart(i) * apart(j) for i in range(p) for j in range(i + 1)}
        out = out.select(*groups.columns, *[(blend(c) + between.get(c, F.lit(0.0))).alias(c) for c in names])
    return out.select(F.col(f"peer_{depth}").alias("peer"), *names)


def peer_estimates(sound: DataFrame, floors: list[float], depth: int) -> DataFrame:
    """Where the ordinary documents of each language and source lie: centres and covariance factors, one row per ``peer``."""
    p, names = len(floors), peer_names(depth)
    cells = stored(count_cells(sound, floors, depth), "statistic_cells")
    peers = cells.select(
        F.explode(F.array(*names)).alias("peer"), *[(F.col(f"s_{i}") / F.col("n")).alias(f"x{i}") for i in range(p)],
        "n", *[c for c in cells.columns if c[:2] in ("s_", "q_")],
    )
    groups = cells.groupBy(*[name.alias(f"peer_{i}") for i, name in enumerate(names)]).agg(F.sum("n").alias(f"n_{depth}"))
    for level in range(1, depth):
        groups = groups.withColumn(f"n_{level}", F.sum(f"n_{depth}").over(Window.partitionBy(f"peer_{level}")))
    return stored(cholesky(shrunk_estimates(groups, minimum_covariance(stored(peers, "peer_cells"), floors), p, depth), p), "peer_estimates")


def judge_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_cols: tuple[str, ...] = ("lang", "source"),
) -> DataFrame:
    """One row per input row: its counts, whether the fixed rules reject it, its distance and the verdict.

    Null texts count as empty and fail the fixed rules. Null languages and
    sources form groups like any other value. Repeated rows are judged alike.
    An empty table gives an empty result. Only the named columns are read, so
    extra columns of any name do no harm.
    """
    depth = len(group_cols)
    stats = stored(with_statistics(docs, id_col, text_col, group_cols), "text_statistics")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    rows = features(stats.withColumn("base_failed", failed))
    sound = rows.where(~F.col("base_failed"))
    floors = list(FEATURES.values())
    estimates = peer_estimates(sound, floors, depth)
    judged = with_distance(sound.withColumn("peer", peer_names(depth)[-1]), estimates, len(floors))
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select(*counts, F.col("d2").alias("distance"), (F.col("d2") <= MAX_DISTANCE).alias("kept")).unionByName(
        rows.where("base_failed").select(
            *counts, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept")
        )
    )
