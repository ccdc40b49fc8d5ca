"""Toxicity by class-conditional Kneser-Ney models over characters and words.

Two models, one of toxic and one of ordinary documents, predict each character
from the four before it. Both discount what they have seen and give the rest
to one shared distribution of shorter histories, made from continuation counts
of both classes, so inflected or misspelt expressions are judged by the parts
they share with known ones. Whole words of any length are counted beside them.
Characters are those of the text in lower case, in any script.

A text's evidence is the difference of the two log-likelihoods per character,
over the whole text and over its most toxic stretches, and that of its words.
A logistic curve fitted on documents that the models haven't counted turns it
into a probability.

Counts come from the whole texts of all labelled documents, and so does the
curve. The table of log ratios is sent to every task, so scoring is one pass
over the corpus and moves no text. It grows with the number of different parts,
which rises much more slowly than the corpus.
"""

from __future__ import annotations

import functools
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.texts import ROWS, map_texts, saved

ORDER = 5
_DISCOUNT = 0.75
_STRETCHES = (8, 40)  # characters: about a word, about a phrase
_KINDS = 4 + len(_STRETCHES)  # of evidence
_STEP = np.uint64(0x9E3779B97F4A7C15)
# Keep equal hashes of a sequence, a history and a word apart.
_HISTORY, _WORD = np.uint64(0x5851F42D4C957F2D), np.uint64(0xD6E8FEB86659FD93)


@functools.cache
def _in_words() -> np.ndarray:
    """Whether each character is a letter, a mark on one, or a digit."""
    return np.array([c.isalnum() or unicodedata.category(c)[0] == "M" for c in map(chr, range(0x110000))])


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(n - 1, 0), _STEP)]), dtype=np.uint64)


@dataclass
class Pieces:
    """64-bit hashes of a text's parts: for each character the sequence that
    ends with it, the four characters before it, the last four and the middle
    three of the sequence; and each word."""

    sequences: np.ndarray
    histories: np.ndarray
    shorter: np.ndarray
    middles: np.ndarray
    words: np.ndarray


def pieces(text: str | None) -> Pieces:
    codes = np.frombuffer((" " * (ORDER - 1) + (text or "").lower()).encode("utf-32-le", "surrogatepass"), np.uint32)
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(29)
    power = _powers(ORDER)
    n = len(codes) - ORDER + 1
    middle = sum(mixed[k:n + 1 + k] * power[k] for k in range(ORDER - 2))
    history = middle + mixed[ORDER - 2:n + ORDER - 1] * power[ORDER - 2]
    inside = _in_words()[codes]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    words = np.zeros(0, np.uint64)
    if len(starts):
        lengths = ends - starts
        first = np.cumsum(lengths) - lengths
        place = np.arange(lengths.sum()) - np.repeat(first, lengths)
        words = np.add.reduceat(mixed[inside] * _powers(int(lengths.max()))[place], first)
    return Pieces(history[:n] + mixed[ORDER - 1:] * power[ORDER - 1], history[:n] ^ _HISTORY, history[1:] ^ _HISTORY, middle[1:], words ^ _WORD)


def _signed(hashes: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(hashes).view(np.int64)


def count_pieces(labelled: DataFrame) -> DataFrame:
    """(code, history, shorter, middle, toxic, ordinary): how often each
    sequence and each word occurs in the texts of either class. Words have no
    history. ``labelled`` has the columns text and toxic (0 or 1)."""
    names = ["code", "history", "shorter", "middle"]

    def run(batches):
        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, whole.num_rows, ROWS)):
            found = [pieces(text) for text in batch.column("text").to_pylist()]
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
            for columns in (("sequences", "histories", "shorter", "middles"), ("words",)):
                of_class = np.repeat(toxic, [len(getattr(p, columns[0])) for p in found])
                rows = pa.table({name: _signed([getattr(p, c) for p in found]) for name, c in zip(names, columns)}
                                | {"toxic": of_class, "ordinary": 1 - of_class})
                counted = rows.group_by(names[:len(columns)], use_threads=False).aggregate([("toxic", "sum"), ("ordinary", "sum")])
                missing = pa.nulls(len(counted), pa.int64())
                yield from pa.table(
                    [counted[name] if name in counted.column_names else missing for name in names]
                    + [counted["toxic_sum"], counted["ordinary_sum"]], names=[*names, "toxic", "ordinary"]).to_batches()

    counts = labelled.select("text", F.col("toxic").cast("int")).mapInArrow(run, ", ".join(f"{name} long" for name in [*names, "toxic", "ordinary"]))
    return counts.groupBy("code").agg(
        *(F.first(name).alias(name) for name in names[1:]), F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _log_ratio(shared) -> tuple:
    """The log of toxic over ordinary probability, of a piece counted and of one
    not yet seen, from counts and the totals (_all) and kinds (_kinds) of its history."""

    def left_over(name):
        return F.when(F.col(f"{name}_all") > 0, _DISCOUNT * F.col(f"{name}_kinds") / F.col(f"{name}_all")).otherwise(1.0)

    def probability(name):
        seen = F.greatest(F.col(name) - _DISCOUNT, F.lit(0.0)) / F.greatest(F.col(f"{name}_all"), F.lit(1))
        return seen + left_over(name) * shared

    return (F.log(probability("toxic") / probability("ordinary")).cast("float"),
            F.log(left_over("toxic") / left_over("ordinary")).cast("float"))


def log_ratios(counts: DataFrame) -> DataFrame:
    """(code, ratio): the log of toxic over ordinary probability of each counted
    sequence's last character, of any character not yet seen after a counted
    history, and of each counted word."""
    totals = [f for name in ("toxic", "ordinary")
              for f in (F.sum(name).alias(f"{name}_all"), F.sum((F.col(name) > 0).cast("long")).alias(f"{name}_kinds"))]
    c = counts.where("history is not null")
    shared = c.groupBy("shorter").agg(F.count("*").alias("before"), F.first("middle").alias("middle"))
    all_before = shared.groupBy("middle").agg(F.sum("before").alias("all_before"))
    shared = shared.join(all_before, "middle").select("shorter", (F.col("before") / F.col("all_before")).alias("shared"))
    histories = c.groupBy("history").agg(*totals)
    seen, unseen = _log_ratio(F.col("shared"))
    words = counts.where("history is null")
    all_words = words.agg(*totals, F.count("*").alias("kinds"))
    return (c.join(shared, "shorter").join(histories, "history").select("code", seen.alias("ratio"))
            .unionByName(histories.select(F.col("history").alias("code"), unseen.alias("ratio")))
            .unionByName(words.crossJoin(F.broadcast(all_words)).select("code", _log_ratio(1 / F.col("kinds"))[0].alias("ratio"))))


def _known(hashes: np.ndarray, codes: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """The ratio of each hash; NaN where ``codes`` (sorted) lacks it."""
    if not len(codes) or not len(hashes):
        return np.full(len(hashes), np.nan, np.float32)
    coded = pa.array(hashes).dictionary_encode()
    wanted = coded.dictionary.to_numpy()
    at = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
    return np.where(codes[at] == wanted, ratios[at], np.float32(np.nan))[coded.indices.to_numpy()]


def evidence(texts: list[str | None], codes: np.ndarray, ratios: np.ndarray) -> list[list[float]]:
    """Per text: the log-likelihood difference per character of the whole text,
    then of its most toxic stretch of each length; the share of word-long
    stretches that speak clearly for the toxic model; and the mean and the
    highest log ratio of its words. Parts not in ``codes`` count as 0."""
    found = [pieces(text) for text in texts]
    each = _known(_signed([p.sequences for p in found]), codes, ratios)
    unseen = np.isnan(each)
    each[unseen] = _known(_signed([p.histories for p in found])[unseen], codes, ratios)
    each = np.nan_to_num(each)
    words = np.nan_to_num(_known(_signed([p.words for p in found]), codes, ratios))
    measured, at, word_at = [], 0, 0
    for p in found:
        own, own_words = each[at:at + len(p.sequences)], words[word_at:word_at + len(p.words)]
        at, word_at = at + len(p.sequences), word_at + len(p.words)
        if not len(own):
            measured.append([0.0] * _KINDS)
            continue
        total = np.concatenate([[0.0], np.cumsum(own, dtype=np.float64)])
        means = [(total[n:] - total[:-n]) / n for n in (min(s, len(own)) for s in _STRETCHES)]
        of_words = (own_words.mean(), own_words.max()) if len(own_words) else (0.0, 0.0)
        measured.append([float(v) for v in (total[-1] / len(own), *(m.max() for m in means), (means[0] > 1.0).mean(), *of_words)])
    return measured


@dataclass
class ToxicityModel:
    codes: np.ndarray  # of all counted parts, sorted
    ratios: np.ndarray  # the log ratio of each
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # one per kind of evidence, then the constant


def fit_curve(measured: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logistic regression by Newton steps on standardised evidence, over rows
    (toxic, evidence). A step sums up its rows inside the tasks that hold them."""
    each = [F.col("evidence")[i] for i in range(_KINDS)]
    found = measured.agg(*(F.avg(e) for e in each), *(F.stddev_pop(e) for e in each)).first()
    center, scale = np.array(found[:_KINDS]), np.array(found[_KINDS:]) + 1e-6
    weights = np.zeros(_KINDS + 1)

    def sums(batches):
        total = np.zeros((_KINDS + 1, _KINDS + 2))
        for batch in batches:
            evidence = batch.column("evidence").flatten().to_numpy(zero_copy_only=False).reshape(-1, _KINDS)
            x = np.hstack([(evidence - center) / scale, np.ones((len(evidence), 1))])
            odds = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            total[:, 0] += x.T @ (odds - batch.column("toxic").to_numpy(zero_copy_only=False))
            total[:, 1:] += (x * (odds * (1 - odds))[:, None]).T @ x
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], names=["sums"])

    for _ in range(30):
        total = sum(np.array(r["sums"]) for r in measured.mapInArrow(sums, "sums array<double>").collect()).reshape(_KINDS + 1, -1)
        step = np.linalg.solve(total[:, 1:] + 0.1 * np.eye(len(weights)), total[:, 0] + 0.1 * weights)
        weights = weights - step
        if np.abs(step).max() < 1e-12:
            break
    return center, scale, weights


def with_evidence(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``text`` replaced by the column evidence, in one pass over
    the texts."""
    sent = docs.sparkSession.sparkContext.broadcast((model.codes, model.ratios))
    return map_texts(docs, lambda: lambda texts: [evidence(texts, *sent.value)], "evidence array<double>")


def train(labelled: DataFrame) -> ToxicityModel:
    """Fit on rows (doc_id, text, toxic); rows with a NULL label are ignored.

    Four fifths of the documents are counted and the rest fit the curve. Every
    task receives 12 bytes for each different part of the counted texts.
    Without both classes every score is 0.5.
    """
    rows = labelled.where(F.col("toxic").isin(0, 1)).select("doc_id", "text", "toxic")
    fifth = F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(5))
    counts = saved(count_pieces(rows.where(fifth > 0)), "toxicity-counts")
    table = log_ratios(counts).toArrow()
    codes, ratios = table["code"].to_numpy(), table["ratio"].to_numpy()
    order = np.argsort(codes)
    model = ToxicityModel(codes[order], ratios[order], np.zeros(_KINDS), np.ones(_KINDS), np.zeros(_KINDS + 1))
    measured = saved(with_evidence(rows.where(fifth == 0), model).select("toxic", "evidence"), "toxicity-evidence")
    if measured.select("toxic").distinct().count() == 2:
        model.center, model.scale, model.weights = fit_curve(measured)
    return model


def rate(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``text`` replaced by score (0 to 1) and predicted (1 from
    ``threshold`` on). NULL and empty texts are scored by the curve's value for
    no evidence. Columns named score, predicted or evidence are replaced."""
    found = with_evidence(docs.drop("score", "predicted", "evidence"), model)
    slopes = model.weights[:-1] / model.scale
    constant = float(model.weights[-1] - slopes @ model.center)
    total = sum((F.col("evidence")[i] * float(slope) for i, slope in enumerate(slopes)), F.lit(constant))
    return found.withColumn("score", 1 / (1 + F.exp(-total))).drop("evidence").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
