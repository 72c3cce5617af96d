"""Mixing a corpus to target weights of domains that are known for some documents only."""

from __future__ import annotations

import logging
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

log = logging.getLogger(__name__)

#: Classes of a feature's value, words that mark a domain, and labelled documents they are chosen from.
BINS, MARKERS, SAMPLE = 16, 200, 20_000
SYMBOLS = r"*$%&#@!|^~<>{}\[\]=+_/\\"
CAPITALS = "A-Z"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[\s.,;:!?\"()]+"), "")


def _number_of(characters: str, text: Column) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def _share(part: Column, whole: Column) -> Column:
    return F.least(F.lit(BINS - 1), F.floor(BINS * F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0)))).cast("int")


def marker_words(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> dict[str, list[str]]:
    """For each domain up to ``MARKERS`` words whose presence speaks most for it, from at most ``SAMPLE`` labelled documents."""
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    sample = docs.join(F.broadcast(chosen), "doc_id").select("domain", F.array_distinct(_words(F.col("text"))).alias("words"))
    sizes = {r.domain: r["count"] for r in sample.groupBy("domain").count().collect()}
    total = sum(sizes.values())
    uses = sample.select("domain", F.explode("words").alias("word")).groupBy("word").pivot("domain", domains).count().na.fill(0)
    uses = materialize(uses, "marker-counts")  # read once for each domain
    everywhere = reduce(lambda a, b: a + b, (F.col(f"`{d}`") for d in domains))
    found = {}
    for d in domains:
        size = sizes.get(d, 0)
        inside = (F.col(f"`{d}`") + 0.5) / (size + 1)
        outside = (everywhere - F.col(f"`{d}`") + 0.5) / (total - size + 1)
        worth = inside * F.log(inside / outside)
        best = uses.where((F.col(f"`{d}`") >= 5) & (inside > 3 * outside)).orderBy(F.desc(worth), "word").limit(MARKERS)
        found[d] = [r.word for r in best.select("word").collect()]
    return found


def features(docs: DataFrame, markers: dict[str, list[str]]) -> DataFrame:
    """``doc_id, tokens`` (words) and ``bins``: classes of the text's shape, and of how many markers of each domain it has."""
    text, size = F.col("text"), F.length("text")
    measured = docs.select("doc_id", "text", _words(text).alias("words")).withColumn("distinct", F.array_distinct("words"))
    lines = F.split(text, "\n")
    found = [F.least(F.lit(BINS - 1), F.size(F.array_intersect("distinct", F.lit(m)))) if m else F.lit(0) for m in markers.values()]
    bins = [
        _share(F.size("distinct"), F.size("words")),
        _share(F.size(F.array_distinct(lines)), F.size(lines)),
        _share(_number_of(CAPITALS, text), size),
        _share(4 * _number_of(SYMBOLS, text), size),
        F.least(F.lit(BINS - 1), F.floor(F.log2(F.size("words") + 1))),
        *found,
    ]
    return measured.select("doc_id", F.size("words").cast("long").alias("tokens"), F.array(*(b.cast("int") for b in bins)).alias("bins"))


def posteriors(measured: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """Add ``posterior``, the probability of each domain by naive Bayes on ``bins``, counted over all labelled documents."""
    known = measured.join(labelled, "doc_id").select("domain", F.posexplode("bins").alias("feature", "bin"))
    counts = {(r.domain, r.feature, r.bin): r["count"] for r in known.groupBy("domain", "feature", "bin").count().collect()}
    n = len(domains) + 5
    sizes = {d: sum(counts.get((d, 0, b), 0) for b in range(BINS)) for d in domains}
    logs = []
    for d in domains:
        likely = [
            F.element_at(
                F.lit([float(np.log((counts.get((d, f, b), 0) + 0.5) / (sizes[d] + BINS / 2))) for b in range(BINS)]),
                F.get("bins", F.lit(f)) + 1,
            )
            for f in range(n)
        ]
        prior = float(np.log((sizes[d] + 1) / (sum(sizes.values()) + len(domains))))
        logs.append(reduce(lambda a, b: a + b, likely, F.lit(prior)))
    most = F.array_max("logs")
    weights = F.transform("logs", lambda x: F.exp(x - most))
    total = F.aggregate("weights", F.lit(0.0), lambda a, x: a + x)
    return (
        measured.withColumn("logs", F.array(*logs))
        .withColumn("weights", weights)
        .withColumn("posterior", F.transform("weights", lambda x: x / total))
        .drop("logs", "weights", "bins")
    )


def fit_rates(
    measured: DataFrame, targets: dict[str, float], rounds: int = 40, tolerance: float = 1e-6, highest: float | None = None
) -> Column:
    """The rate of each document, as an expression on ``posterior``.

    Rates start at 1 and minimize the squared distance between the expected tokens of each domain,
    ``sum(rate * tokens * posterior)``, and its target, by projected gradient steps: each moves the
    rates against the gradient, scaled by the documents still free to move, and sets negative ones
    to 0 and those above ``highest`` to it.
    Every step is one aggregate of a few sums; only those reach the driver.
    """
    size = len(targets)
    p = [F.get("posterior", F.lit(i)) for i in range(size)]
    wanted = np.array(list(targets.values()), "float64")
    top = float("inf") if highest is None else float(highest)
    rate = best = F.lit(min(1.0, top))
    closest = float("inf")
    for _ in range(rounds):
        used = F.when((rate > 0) & (rate < top), F.col("tokens")).otherwise(0)
        sums = [F.sum(rate * F.col("tokens") * x) for x in p] + [F.sum(used * p[i] * p[j]) for i in range(size) for j in range(size)]
        row = np.array([x or 0.0 for x in measured.agg(*(s.alias(f"s{i}") for i, s in enumerate(sums))).first()])
        missing, scale = row[:size] - wanted, row[size:].reshape(size, size)
        error = float(np.abs(missing).max() / max(wanted.sum(), 1))
        if error < closest * 0.999:
            best, closest = rate, error
        else:
            break
        if error < tolerance:
            break
        step = np.linalg.solve(scale + (1e-9 * np.trace(scale) + 1e-9) * np.eye(size), missing)
        moved = rate - reduce(lambda a, b: a + b, (float(s) * x for s, x in zip(step, p, strict=True)))
        rate = F.least(F.lit(top), F.greatest(F.lit(0.0), moved))
    return best


def _rates_from_one(measured: DataFrame, weights: dict[str, float], highest: float | None) -> Column:
    """Rates of 1 and more: every document once, and repeats that bring the domains to their weights.

    Rates linear in the posterior that meet the weights grow with the total, so there is a least
    total at which the lowest of them is 1.  Where domains are hard to tell apart it is very large
    or does not exist; then the total is twice what the scarcest target needs, and the fit gets as
    near as it can.  With a ``highest`` rate, the total is at most what the scarcest domain can fill.
    """
    p = [F.get("posterior", F.lit(i)) for i in range(len(weights))]
    sums = [F.sum(F.col("tokens") * x * y) for x in p for y in p]
    row = measured.agg(*(s.alias(f"s{i}") for i, s in enumerate(sums))).first()
    shared = np.array([x or 0.0 for x in row]).reshape(len(p), len(p))
    own = shared.sum(axis=0)  # posteriors of a document add up to 1
    wanted = np.array(list(weights.values()), "float64")
    lowest = np.linalg.solve(shared + (1e-9 * np.trace(shared) + 1e-9) * np.eye(len(own)), wanted).min()
    total = 2 * (own / wanted).max()
    if lowest > 0:
        total = min(total, 1 / lowest)
    if highest is not None:
        total = min(total, highest * (own / wanted).min())
    more = dict(zip(weights, np.maximum(wanted * total - own, 0.0), strict=True))
    return 1 + fit_rates(measured, more, highest=None if highest is None else highest - 1)


def shares_reached(rates: DataFrame, weights: dict[str, float]) -> dict[str, float]:
    """Each domain's share of the expected tokens when documents are used at their ``rate``."""
    sums = [F.sum(F.col("rate") * F.col("tokens") * F.get("posterior", F.lit(i))) for i in range(len(weights))]
    found = [x or 0.0 for x in rates.agg(*(s.alias(f"s{i}") for i, s in enumerate(sums))).first()]
    return {d: x / (sum(found) or 1.0) for d, x in zip(weights, found, strict=True)}


def mixing_rates(
    docs: DataFrame,
    labelled: DataFrame,
    weights: dict[str, float],
    keep_all: bool = False,
    highest: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """How often each document should be used so that domains get their weights.

    ``labelled`` names the ``domain`` of some documents.  A classifier learned from them gives every
    document a probability of each domain, and ``fit_rates`` finds rates at which the expected tokens
    of the domains have the target ``weights``.  All tokens together stay as many as they are.  With
    ``keep_all`` no rate is below 1: documents of the other domains are repeated instead of using any less often,
    so there are more tokens in the end.  No document is used more than ``highest`` times, if that is given.
    Where that or the classifier keeps a domain more than a hundredth of all tokens away from its
    target, a warning names the shares reached; ``shares_reached`` computes them.

    Returns ``doc_id, tokens, posterior`` (in the order of ``weights``), ``rate`` and ``copies``: the
    rate rounded up or down by a hash of the id, so that the total is met on average.  Null texts are
    empty and have no tokens.  Labels of unknown domains or ids are ignored; of several for one id the first by
    name holds.  Only DataFrame functions are used.
    """
    domains = list(weights)
    source = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    known = labelled.where(F.col("domain").isin(domains)).groupBy(F.col(id_col).alias("doc_id")).agg(F.min("domain").alias("domain"))
    measured = materialize(features(source, marker_words(source, known, domains)), "features")
    likely = materialize(posteriors(measured, known, domains), "posteriors")
    if keep_all:
        rate = _rates_from_one(likely, weights, highest)
    else:
        now = likely.agg(*(F.sum(F.col("tokens") * F.get("posterior", F.lit(i))).alias(d) for i, d in enumerate(domains))).first()
        total = sum(x or 0.0 for x in now) / sum(weights.values())
        rate = fit_rates(likely, {d: w * total for d, w in weights.items()}, highest=highest)
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) / float(1 << 32)
    rated = likely.withColumn("rate", rate)
    reached, whole = shares_reached(rated, weights), sum(weights.values())
    if any(abs(reached[d] - w / whole) > 0.01 for d, w in weights.items()):
        log.warning("the targets cannot be met; shares of tokens reached: %s", {d: round(x, 3) for d, x in reached.items()})
    return rated.withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def mixed(docs: DataFrame, rates: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents, each as often as ``rates.copies`` says.  Documents without an id stay once."""
    copies = rates.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias(id_col)).agg(F.min("copies").alias("__copies"))
    used = docs.join(copies, id_col).where(F.col("__copies") > 0)
    repeated = used.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*docs.columns)
    return repeated.unionByName(docs.where(F.col(id_col).isNull()))
