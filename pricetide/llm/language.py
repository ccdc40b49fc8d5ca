"""Language identification by averaged hashed subword embeddings.

A text is the mean of the embeddings of its subwords (runs of three to five
bytes within words, hashed into buckets), followed by a linear softmax. Both
are trained by stochastic gradient descent on a bounded sample of labelled
documents. As the model is linear after the mean, prediction needs only one
score per bucket and language.

Confidence is calibrated on documents kept out of training: one temperature
makes it a probability. It only compares the known languages, so a text in
another one is told by its familiarity: how usual its subwords are in the
likeliest language, against texts in that language and in the others.
"""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.texts import map_texts

UNDETERMINED = "und"
_BITS = 17
# Bytes as subwords see them: lower case, anything that isn't a letter a space.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def subwords(text: str) -> np.ndarray:
    """The bucket of every subword of a whole text."""
    codes = _FOLD[np.frombuffer(f" {text} ".encode("utf-8", "surrogatepass"), np.uint8)]
    space = codes == 32
    buckets = []
    inside = np.ones(len(codes), bool)
    value = codes * np.uint32(0x9E3779B1)
    for size in (2, 3, 4, 5):
        value = (value[:-1] + codes[size - 1:]) * np.uint32(0x85EBCA6B)
        if size > 2:
            # spaces may stand at either end but not within
            inside = inside[:len(value)] & ~space[size - 2:len(codes) - 1]
            mixed = value[inside]
            buckets.append((mixed ^ (mixed >> np.uint32(15))) >> np.uint32(32 - _BITS))
        value = value ^ (value >> np.uint32(13))
    return np.concatenate(buckets)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # bucket x language
    usual: np.ndarray  # bucket x language: log of the share in its training texts
    temperature: float = 1.0
    floor: np.ndarray | None = None  # per language: least mean of usual that a long text needs
    leeway: np.ndarray | None = None  # per language: what a text of one subword may lack

    def confidence(self, found: np.ndarray) -> np.ndarray:
        """Probability of each language for a text's subwords."""
        logits = self.scores[found].mean(axis=0) if len(found) else np.zeros(len(self.languages), np.float32)
        odds = np.exp((logits - logits.max()) / self.temperature)
        return odds / odds.sum()

    def familiar(self, found: np.ndarray, language: int) -> bool:
        """Whether a text's subwords are usual enough for a language; short
        texts, which vary more, may be less usual."""
        if self.floor is None or not len(found):
            return True
        return bool(self.usual[found, language].mean() >= self.floor[language] - self.leeway[language] / np.sqrt(len(found)))

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The likeliest language, its probability, and whether the text is
        familiar enough to be in it; undetermined, with 0, where there is no
        letter."""
        if not text or not has_letter(text) or not self.languages:
            return UNDETERMINED, 0.0, False
        found = subwords(text)
        odds = self.confidence(found)
        best = int(odds.argmax())
        return self.languages[best], float(odds[best]), self.familiar(found, best)


def fit(samples: list[tuple[str, str]], dimensions: int = 16, epochs: int = 8, rate: float = 4.0,
        false_rejections: float = 0.001, seed: int = 5) -> LanguageModel:
    """Train on (text, language) pairs; every fifth one calibrates."""
    languages = sorted({language for _, language in samples})
    random = np.random.default_rng(seed)
    embedding = random.normal(0, 0.1, (1 << _BITS, dimensions)).astype(np.float32)
    weights = np.zeros((dimensions, len(languages)), np.float32) + random.normal(0, 0.1, (dimensions, len(languages))).astype(np.float32)
    taught = []
    for text, language in (s for i, s in enumerate(samples) if i % 5):
        found, times = np.unique(subwords(text), return_counts=True)
        if len(found):
            taught.append((found, (times / times.sum()).astype(np.float32), languages.index(language)))
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for i in random.permutation(len(taught)):
            found, share, wanted = taught[i]
            mean = share @ embedding[found]
            logits = mean @ weights
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[wanted] -= 1
            back = weights @ error
            weights -= step * np.outer(mean, error)
            embedding[found] -= step * np.outer(share, back)
    times = np.ones((1 << _BITS, len(languages)))
    for text, language in (s for i, s in enumerate(samples) if i % 5):
        np.add.at(times[:, languages.index(language)], subwords(text), 1)
    model = LanguageModel(languages, embedding @ weights, np.log(times / times.sum(axis=0)).astype(np.float32))
    return calibrate(model, [s for i, s in enumerate(samples) if i % 5 == 0], false_rejections)


def calibrate(model: LanguageModel, samples: list[tuple[str, str]], false_rejections: float) -> LanguageModel:
    known = [(subwords(text), model.languages.index(language)) for text, language in samples if has_letter(text)]
    if not known:
        return model

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -sum(np.log(max(model.confidence(found)[wanted], 1e-12)) for found, wanted in known)

    model.temperature = min((0.1, 0.2, 0.4, 0.7, 1.0, 1.5, 2.5, 4.0), key=loss)
    many = range(len(model.languages))
    model.floor, model.leeway = np.zeros(len(many)), np.zeros(len(many))
    for language in many:
        texts = [[model.usual[found, language] for found, wanted in known if wanted == other and len(found)] for other in many]
        # Texts of the other known languages stand for unknown ones; with none,
        # subwords drawn at random do. The floor is halfway to the nearest.
        own = texts.pop(language) or [model.usual[:, language]]
        foreign = max((np.median([v.mean() for v in other]) for other in texts if other), default=model.usual[:, language].mean())
        model.floor[language] = (np.median([v.mean() for v in own]) + foreign) / 2
        # Subwords overlap, so a text holds fewer independent ones than it has.
        model.leeway[language] = -NormalDist().inv_cdf(false_rejections) * 2 * np.median([v.std() for v in own])
    return model


def labelled_sample(docs: DataFrame, per_language: int) -> list[tuple[str, str]]:
    """About ``per_language`` labelled texts of each language (all, if fewer),
    chosen by a hash of id and text; ordered, so training is repeatable."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    sizes = known.groupBy("lang").count()
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 30)) / (1 << 30)
    taken = known.join(F.broadcast(sizes), "lang").where(draw * F.col("count") < per_language)
    return sorted((r["text"], r["lang"]) for r in taken.select("text", "lang").collect())


def train(docs: DataFrame, per_language: int = 600, **options) -> LanguageModel:
    """Fit on a sample of at most about ``per_language`` rows per language."""
    samples = labelled_sample(docs, per_language)
    order = np.random.default_rng(3).permutation(len(samples))
    return fit([samples[i] for i in order], **options)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``text`` replaced by lang_pred, score (0 to 1) and
    accepted. A text that is NULL or has no letter is undetermined, with score
    0, and not accepted. Other columns pass through; the three named columns
    are replaced where they exist."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def compute(texts):
            found = [sent.value.predict(text) for text in texts]
            return [[row[i] for row in found] for i in range(3)]

        return compute

    return map_texts(docs.drop("lang_pred", "score", "accepted"), make, "lang_pred string, score double, accepted boolean")


def keep_known(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose language the model accepts, unchanged."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    accept = lambda: lambda texts: [[sent.value.predict(text)[2] for text in texts]]
    return map_texts(docs, accept, "__accepted boolean", keep=True).where("__accepted").select(docs.columns)
