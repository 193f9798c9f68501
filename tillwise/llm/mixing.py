"""Mix a corpus to target weights when documents belong to domains only softly.

A classifier fitted on a labelled table gives every document its probabilities
of belonging to each domain. Document rates (how often each document is used)
are then found by projected gradient steps so that the expected tokens per
domain match the targets. Each step needs only the totals per domain, which
Spark sums over all documents; rates are never collected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.session import cut_lineage, ship_package

from .texts import LETTER_WORDS, flat_bytes, slices, word_hashes

_BITS = 14
#: Words of evidence that a whole text counts for at most, however long it is.
EVIDENCE = 32
#: Labelled rows that a rare domain is learnt from, if it has as many.
LEAST_ROWS = 200
#: Steps after which the rates are written down rather than worked out from the start.
_STEPS_HELD = 16


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, ends = word_hashes(*flat_bytes(texts), LETTER_WORDS)
    return (words >> np.uint64(64 - _BITS)).astype(np.int64), ends


def fit_domains(labelled: DataFrame, max_rows: int = 20_000, domain_col: str = "domain", text_col: str = "text", id_col: str = "doc_id") -> tuple[list[str], np.ndarray, np.ndarray]:
    """Domains, their log shares and log word frequencies (domains x hashed words).

    Domains and shares come from all labelled rows. Words are counted in about
    ``max_rows`` of them, chosen by a hash of id and text, and in more of
    rare domains. Rows with a null domain are left out.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text", f"CAST(`{domain_col}` AS string) AS domain").filter("domain IS NOT NULL")
    sizes = {r["domain"]: r["count"] for r in rows.groupBy("domain").count().collect()}
    share = min(1.0, max_rows / max(1, sum(sizes.values())))
    chosen = rows
    if share < 1:
        limits = F.create_map(*(F.lit(x) for d, n in sizes.items() for x in (d, int(max(share, min(1.0, LEAST_ROWS / n)) * (1 << 20)))))
        chosen = rows.filter(F.pmod(F.xxhash64("id", "text", F.lit("domain")), F.lit(1 << 20)) < limits[F.col("domain")])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for part in slices(batches, "text"):
            buckets, ends = _buckets(part["text"])
            for domain, a, b in zip(part["domain"].to_pylist(), ends, ends[1:], strict=False):
                own = total.setdefault(domain, np.zeros(1 << _BITS))
                own += np.bincount(buckets[a:b], minlength=1 << _BITS)
        for domain, own in total.items():
            at = np.flatnonzero(own)
            yield pa.record_batch([pa.array([domain] * len(at), pa.string()), pa.array(at), pa.array(own[at])], ["domain", "at", "n"])

    counts = chosen.select("text", "domain").mapInArrow(count, "domain string, at long, n double").groupBy("domain", "at").agg(F.sum("n").alias("n")).toPandas()
    domains = sorted(sizes)
    place = {d: k for k, d in enumerate(domains)}
    words = np.full((len(domains), 1 << _BITS), 0.1)
    words[[place[d] for d in counts["domain"]], counts["at"].to_numpy(np.int64)] += counts["n"].to_numpy(np.float64)
    n = np.array([sizes[d] for d in domains], np.float64)
    return domains, np.log(n / max(1.0, n.sum())), np.log(words / words.sum(axis=1, keepdims=True))


def domain_posteriors(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, tokens`` (words) and ``posteriors`` in the order of the model's domains.

    A null or empty text has no tokens and the domains' shares as posteriors.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model[1:])

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prior, words = shared.value
        for part in slices(batches, "text"):
            buckets, ends = _buckets(part["text"])
            n = np.diff(ends)
            if not len(words):
                yield pa.record_batch([part["id"], pa.array(n.astype(np.int64)), pa.array([[]] * len(n), pa.list_(pa.float64()))], ["id", "tokens", "posteriors"])
                continue
            sums = np.stack([np.concatenate([[0.0], np.cumsum(w[buckets])])[ends] for w in words], axis=1)
            score = prior + np.diff(sums, axis=0) * np.minimum(1.0, EVIDENCE / np.maximum(n, 1))[:, None]
            p = np.exp(score - score.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            yield pa.record_batch([part["id"], pa.array(n.astype(np.int64)), pa.array(list(p), pa.list_(pa.float64()))], ["id", "tokens", "posteriors"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text")
    return rows.mapInArrow(weigh, f"id {kind}, tokens long, posteriors array<double>").withColumnRenamed("id", id_col)


def mixing_rates(weighed: DataFrame, domains: list[str], targets: dict[str, float], least_rate: float = 0.0, total: float | None = None, tolerance: float = 1e-4) -> DataFrame:
    """Add each document's ``rate`` so that expected domain tokens match the targets.

    ``targets`` holds a weight per domain; ``total`` is the wanted number of
    tokens, by default the least for which no domain has to shrink. The rates
    minimise the squared distance to the targets, start from 1 and never fall
    below ``least_rate`` (0 or more). Steps end when every domain is within
    ``tolerance`` of the total, or when ten steps together bring the totals
    closer by less than that, as where ``least_rate`` keeps them apart.
    Documents without tokens keep rate 1. Targets that are not among the
    domains are left out, and the others keep their proportions; if none is
    left, every rate is 1.

    A document's step is the gradient divided by a bound on the curvature along
    its own rate, so a step without momentum never leads away from the targets.
    One with momentum that does is taken back and made again without.
    """
    size = len(domains)
    share = np.array([targets.get(d, 0.0) for d in domains])
    share = share / share.sum() if share.sum() else share
    p = [F.get("posteriors", F.lit(k)) for k in range(size)]

    def totals(rows: DataFrame) -> np.ndarray:
        found = rows.agg(*(F.sum(F.col("tokens") * F.col("state.rate") * a) for a in p)).first() if size else ()
        return np.array([v or 0.0 for v in found])

    weighed = weighed.withColumn("state", F.struct(F.lit(1.0).alias("rate"), F.lit(1.0).alias("before")))
    first = now = before = totals(weighed)
    if total is None:
        total = max((n / s for n, s in zip(now, share, strict=True) if s > 0), default=0.0)
    wanted = share * total
    curvature = sum((a * F.lit(float(c)) for a, c in zip(p, first, strict=True)), F.lit(0.0))

    def move(state: Column, step: Column) -> Column:
        """A step's first number is its momentum, the others are the gaps of the domains."""
        ahead = state["rate"] + F.get(step, F.lit(0)) * (state["rate"] - state["before"])
        pull = sum((a * F.get(step, F.lit(k + 1)) for k, a in enumerate(p)), F.lit(0.0)) / curvature
        return F.struct(F.greatest(F.lit(float(least_rate)), ahead + pull).alias("rate"), state["rate"].alias("before"))

    def after(steps: list[list[float]]) -> DataFrame:
        moved = F.aggregate(F.lit(steps).cast("array<array<double>>"), F.col("state"), move) if steps else F.col("state")
        return weighed.withColumn("state", F.when((F.col("tokens") > 0) & (curvature > 0), moved).otherwise(F.col("state")))

    steps, pace, distances = [], 1.0, [float(np.linalg.norm(wanted - now))]
    while total and np.abs(wanted - now).max() > tolerance * total:
        if len(distances) > 10 and distances[-11] - distances[-1] < tolerance * total:
            break
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        momentum = (pace - 1) / faster
        found = totals(after([*steps, step := [momentum, *(wanted - now - momentum * (now - before)).tolist()]]))
        distance = float(np.linalg.norm(wanted - found))
        if distance > distances[-1]:
            if not momentum:
                break
            pace = 1.0
            continue
        steps.append(step)
        distances.append(distance)
        before, now, pace = now, found, faster
        if len(steps) == _STEPS_HELD:
            weighed, steps = cut_lineage(after(steps)), []
    return after(steps).withColumn("rate", F.col("state.rate")).drop("state")


def mix_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], least_rate: float = 0.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``id, tokens, posteriors`` (a map by domain), ``rate`` and ``copies``.

    ``copies`` is the rate rounded up or down at random (by a hash of the id),
    so that its expectation is the rate. Repeated rows are weighed one by one.
    """
    model = fit_domains(labelled, text_col=text_col, id_col=id_col)
    weighed = cut_lineage(domain_posteriors(docs, model, id_col, text_col))
    rated = mixing_rates(weighed, model[0], targets, least_rate)
    chance = F.pmod(F.xxhash64(F.col(id_col), F.lit("copies")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    names = F.array(*(F.lit(d) for d in model[0])).cast("array<string>")
    return rated.select(id_col, "tokens", F.map_from_arrays(names, "posteriors").alias("posteriors"), "rate", F.floor(F.col("rate") + chance).cast("int").alias("copies"))
