"""A convolutional classifier of toxic texts, trained here on labelled documents."""

from __future__ import annotations

import pickle
import zlib
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.arrow import by_value, map_batches, utf8, with_outputs

#: Lower-cases A-Z and turns ASCII punctuation into spaces.
_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)


@dataclass(frozen=True)
class Settings:
    """Size of the network, and of the ``documents`` and ``updates`` with which its training starts."""

    buckets: int = 1 << 20
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    stem: int = 4
    documents: int = 6000
    updates: int = 800
    batch: int = 32
    rate: float = 0.01
    seed: int = 7


def word_buckets(data: bytes, s: Settings) -> np.ndarray:
    """Two hash buckets for every word of a UTF-8 text: of the word, and of its first bytes.

    Inflected forms of a word share its beginning, so a form that training never saw is still known.
    """
    words = data.translate(_WORDS).split()
    stems = [w[: s.stem] for w in words]
    hashes = np.fromiter(map(zlib.crc32, words + stems), "uint32", 2 * len(words))
    hashes[len(words) :] *= np.uint32(2654435761)  # so that a short word and its stem differ
    return (hashes & (s.buckets - 1)).reshape(2, -1).T


@dataclass
class TextCnn:
    """Hashed word embeddings, filters of several widths, the largest response of each, and a logistic output."""

    settings: Settings
    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    output: np.ndarray
    offset: float
    thresholds: dict[str | None, float] = field(default_factory=dict)
    scale: tuple[float, float] = (1.0, 0.0)

    @classmethod
    def untrained(cls, s: Settings) -> TextCnn:
        rng = np.random.default_rng(s.seed)
        return cls(
            s,
            np.zeros((s.buckets, s.dimensions), "float32"),
            [rng.normal(0, 0.3, (w * s.dimensions, s.filters)).astype("float32") for w in s.widths],
            [np.zeros(s.filters, "float32") for _ in s.widths],
            rng.normal(0, 0.3, s.filters * len(s.widths)).astype("float32"),
            0.0,
        )

    def forward(self, words: np.ndarray):
        """The largest response of every filter and where it is; short texts are padded with zero vectors."""
        widest = max(self.settings.widths)
        vectors = self.embeddings[words[:, 0]] + self.embeddings[words[:, 1]]
        if len(words) < widest:
            vectors = np.concatenate([vectors, np.zeros((widest - len(words), self.settings.dimensions), "float32")])
        pooled, places = [], []
        for width, weights, bias in zip(self.settings.widths, self.filters, self.biases, strict=True):
            n = len(vectors) - width + 1
            parts = weights.reshape(width, self.settings.dimensions, -1)
            response = sum(vectors[i : i + n] @ parts[i] for i in range(width))
            place = response.argmax(axis=0)
            pooled.append(response[place, np.arange(response.shape[1])] + bias)
            places.append(place)
        return vectors, np.concatenate(pooled), places

    def logit(self, words: np.ndarray) -> float:
        _, pooled, _ = self.forward(words)
        return float(np.maximum(pooled, 0) @ self.output + self.offset)

    def score(self, data: bytes) -> float:
        """The calibrated probability that a UTF-8 text is toxic."""
        slope, shift = self.scale
        logit = slope * self.logit(word_buckets(data, self.settings)) + shift
        return float(1 / (1 + np.exp(-np.clip(logit, -60, 60))))


class Training:
    """A model with the state of its optimizers, so that learning can go on elsewhere."""

    def __init__(self, model: TextCnn):
        self.model, self.offset, self.step = model, np.array([model.offset], "float32"), 0
        self.moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self.dense()]
        self.squares = np.full(model.settings.buckets, 1e-8, "float32")
        self.touched = np.zeros(model.settings.buckets, "float32")

    def dense(self) -> list[np.ndarray]:
        """All parameters but the embeddings."""
        return [*self.model.filters, *self.model.biases, self.model.output, self.offset]

    def update(self, texts: list[np.ndarray], toxic: np.ndarray) -> None:
        """One step of Adam on the logistic loss; gradients flow through each filter's largest response only."""
        model, s, dense = self.model, self.model.settings, self.dense()
        grads = [np.zeros_like(p) for p in dense]
        changed: dict[int, np.ndarray] = {}
        for words, label in zip(texts, toxic, strict=True):
            vectors, pooled, places = model.forward(words)
            active = np.maximum(pooled, 0)
            error = 1 / (1 + np.exp(-np.clip(active @ model.output + self.offset[0], -60, 60))) - label
            if abs(error) < 0.02:
                continue
            grads[-2] += error * active
            grads[-1] += error
            back = error * model.output * (pooled > 0)
            for k, width in enumerate(s.widths):
                share = back[k * s.filters : (k + 1) * s.filters]
                grads[len(s.widths) + k] += share
                for f in np.flatnonzero(share):
                    at = places[k][f]
                    grads[k][:, f] += share[f] * vectors[at : at + width].ravel()
                    pull = share[f] * model.filters[k][:, f].reshape(width, -1)
                    for (word, stem), g in zip(words[at : at + width].tolist(), pull, strict=False):
                        changed[word] = changed.get(word, 0) + g
                        changed[stem] = changed.get(stem, 0) + g
        self.step += 1
        for p, g, (mean, square) in zip(dense, grads, self.moments, strict=True):
            g = g / len(texts)
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            p -= s.rate * (mean / (1 - 0.9**self.step)) / (np.sqrt(square / (1 - 0.999**self.step)) + 1e-8)
        if changed:  # Adagrad, since few words are touched at a time
            words = np.fromiter(changed, "int64", len(changed))
            g = np.stack(list(changed.values())) / len(texts)
            self.squares[words] += (g * g).mean(axis=1)
            self.touched[words] += 1
            model.embeddings[words] -= 5 * s.rate * g / np.sqrt(self.squares[words])[:, None]
        model.offset = float(self.offset[0])

    def parameters(self) -> np.ndarray:
        """The parameters of ``dense`` in rows as long as an embedding."""
        flat = np.concatenate([p.ravel() for p in self.dense()])
        return np.pad(flat, (0, -len(flat) % self.model.settings.dimensions)).reshape(-1, self.model.settings.dimensions)

    def replace(self, rows: np.ndarray, values: np.ndarray) -> None:
        """Set embeddings by their number, and the rows of ``parameters``, which are numbered after them."""
        buckets, flat = self.model.settings.buckets, self.parameters()
        self.model.embeddings[rows[rows < buckets]] = values[rows < buckets]
        flat[rows[rows >= buckets] - buckets] = values[rows >= buckets]
        sizes = np.cumsum([p.size for p in self.dense()])
        for p, part in zip(self.dense(), np.split(flat.ravel()[: sizes[-1]], sizes[:-1]), strict=True):
            p[...] = part.reshape(p.shape)
        self.model.offset = float(self.offset[0])


def _pressed(thing: TextCnn | Training) -> bytes:
    """What workers load, compressed: most embeddings are zero, and every machine keeps a copy on disk."""
    return zlib.compress(by_value(thing), 1)


def fit(texts: list[np.ndarray], toxic: np.ndarray, s: Settings) -> Training:
    """Start training with ``s.updates`` steps or more over the given texts."""
    model = TextCnn.untrained(s)
    rng = np.random.default_rng(s.seed)
    seen = np.unique(np.concatenate([*texts, np.zeros((0, 2), "uint32")]))
    model.embeddings[seen] = rng.normal(0, 0.1, (len(seen), s.dimensions))
    training = Training(model)
    while training.step < s.updates and len(texts):
        order = rng.permutation(len(texts))
        for first in range(0, len(order), s.batch):
            chosen = order[first : first + s.batch]
            training.update([texts[i] for i in chosen], toxic[chosen])
    return training


def learn_from(training: Training, examples: DataFrame) -> None:
    """Go on learning from every row of ``examples`` (``text`` in UTF-8, ``toxic``), however many there are.

    Each task continues on its own rows from the same state.  The new model is the average of
    theirs: of an embedding, over the tasks that changed it, and by how often they did.
    """
    s, before = training.model.settings, training.step
    training.touched[:] = 0
    shared = examples.sparkSession.sparkContext.broadcast(_pressed(training))
    names = ["row", "weight", *(f"v{i}" for i in range(s.dimensions))]

    def learn(batches):
        import pyarrow as pa

        own, texts, toxic = None, [], []
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                if own is None:
                    own = pickle.loads(zlib.decompress(shared.value))
                    new = ~own.model.embeddings.any(axis=1)  # words that no task has learned from yet
                    own.model.embeddings[new] = 0.1 * np.random.default_rng(s.seed).standard_normal((int(new.sum()), s.dimensions), "float32")
                texts.append(word_buckets(text.as_py(), s))
                toxic.append(label)
                if len(texts) == s.batch:
                    own.update(texts, np.array(toxic, "float32"))
                    texts, toxic = [], []
        if own is None:
            return
        if texts:
            own.update(texts, np.array(toxic, "float32"))
        words, rest = np.flatnonzero(own.touched), own.parameters()
        rows = np.concatenate([words, s.buckets + np.arange(len(rest))])
        weights = np.concatenate([own.touched[words], np.full(len(rest), own.step - before)]).astype("float64")
        values = np.concatenate([own.model.embeddings[words], rest]).astype("float64") * weights[:, None]
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(weights), *map(pa.array, values.T.copy())], names)

    learned = map_batches(examples.select("text", "toxic"), learn, ", ".join(f"{n} {'long' if n == 'row' else 'double'}" for n in names))
    mean = learned.groupBy("row").agg(*((F.sum(n) / F.sum("weight")).alias(n) for n in names[2:]))
    found = mean.toArrow()
    training.replace(found["row"].to_numpy(), np.stack([found[n].to_numpy() for n in names[2:]], axis=1))


def calibrate(model: TextCnn, logits: np.ndarray, toxic: np.ndarray, clean: np.ndarray, langs: list[str | None]) -> None:
    """Scale the output on documents that training did not see, and set the threshold of each language.

    The documents are given as numbers of toxic and clean ones for each output and language.

    A language's threshold is the score with the fewest errors among its calibration documents,
    halfway between two scores; languages with under 20 toxic or 20 clean ones keep 0.5.
    """
    if not toxic.sum() or not clean.sum():
        return
    slope, shift = 1.0, 0.0
    target = toxic * (toxic.sum() + 1) / (toxic.sum() + 2) + clean / (clean.sum() + 2)
    both = toxic + clean
    for _ in range(50):  # Newton's method on two parameters
        p = 1 / (1 + np.exp(-np.clip(slope * logits + shift, -60, 60)))
        w = both * (p * (1 - p) + 1e-6)
        gradient = np.array([((both * p - target) * logits).sum(), (both * p - target).sum()])
        hessian = np.array([[(w * logits * logits).sum(), (w * logits).sum()], [(w * logits).sum(), w.sum()]])
        change = np.linalg.solve(hessian + 1e-4 * np.eye(2), gradient)
        slope, shift = slope - np.clip(change[0], -1, 1), shift - np.clip(change[1], -1, 1)
    model.scale = (max(float(slope), 1e-3), float(shift))
    scores = 1 / (1 + np.exp(-np.clip(model.scale[0] * logits + shift, -60, 60)))
    for lang in set(langs):
        own = np.array([x == lang for x in langs])
        order = np.argsort(scores[own])
        s, t, c = scores[own][order], toxic[own][order], clean[own][order]
        if min(t.sum(), c.sum()) < 20:
            continue
        errors = np.concatenate([[0], np.cumsum(t)]) + np.concatenate([np.cumsum(c[::-1])[::-1], [0]])
        edges = np.concatenate([[0.0], (s[1:] + s[:-1]) / 2, [1.0]])
        best = np.flatnonzero(errors == errors.min())
        model.thresholds[lang] = float(edges[best[len(best) // 2]])


#: Bits in which ``with_label`` marks ids.
_SLOTS = 1 << 25


def with_label(docs: DataFrame, known: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``__id`` is in ``known``, and at most a few others, without a shuffle of ``docs``.

    Every id of ``known`` sets one of ``_SLOTS`` bits, so what is broadcast stays small however many there are.
    A join after this one need not move the texts that nobody labelled.
    """
    if docs.schema["__id"].dataType != known.schema["__id"].dataType:
        return docs  # equal ids of different types have different hashes
    slot = F.pmod(F.xxhash64("__id"), F.lit(_SLOTS))
    word, bit = F.shiftright(slot, 6), (slot % 64).cast("int")
    marks = known.groupBy(word.alias("__word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("__bits"))
    marked = docs.withColumn("__word", word).join(F.broadcast(marks), "__word")
    return marked.where(F.getbit("__bits", bit) == 1).select(*docs.columns)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: Settings = Settings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> TextCnn:
    """Fit the classifier on ``labels.toxic`` and calibrate it, with every labelled document.

    A fifth of them, by the hash of their id, is kept for calibration.  Training starts on
    ``settings.documents`` of the others, gathered as word hashes, since models that begin apart
    cannot be averaged.  If there are more, it goes on over all of them where they are.
    Rows without an id or label are left out, null texts are empty, and of repeated labels of an id the larger holds.
    Without both kinds of label the model scores every text alike.
    """
    toxic = F.least(F.lit(1), F.greatest(F.lit(0), F.max("toxic").cast("int"))).alias("toxic")
    known = labels.where(F.col("toxic").isNotNull()).groupBy(F.col(id_col).alias("__id")).agg(toxic)
    source = docs.select(F.col(id_col).alias("__id"), utf8(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    aside = F.pmod(F.xxhash64("__id", F.lit(1)), F.lit(5)) == 4
    taught = source.where(~aside)
    first = known.join(taught.select("__id"), "__id", "left_semi").orderBy(F.xxhash64("__id"), "__id").limit(settings.documents)
    sample = taught.join(F.broadcast(first), "__id")  # as many ids as the settings allow, so no text is shuffled

    def hashed(batches):
        import pyarrow as pa

        for batch in batches:
            words = [word_buckets(t.as_py(), settings).astype("<u4").tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), *batch.columns[1:]], ["words", "toxic", "key"])

    inputs = sample.select("text", "toxic", F.xxhash64("__id").alias("key"))
    found = map_batches(inputs, hashed, "words binary, toxic int, key long").dropDuplicates(["key"])
    rows = sorted(found.collect(), key=lambda r: r.key)
    texts = [np.frombuffer(r.words, "<u4").reshape(-1, 2) for r in rows]
    training = fit(texts, np.array([r.toxic for r in rows], "float32"), settings)
    if len(rows) >= settings.documents:
        # The merge join deals labelled texts out by id, so what a task learns from does not depend on how files are laid out.
        learn_from(training, with_label(taught, known).join(known.hint("merge"), "__id"))
    model = training.model
    counts = _outputs(with_label(source.where(aside), known), model).join(known, "__id").groupBy("lang", F.round("logit", 2).alias("logit"))
    seen = counts.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).orderBy("logit", "lang").collect()
    calibrate(model, *(np.array([r[n] for r in seen], "float64") for n in ("logit", "toxic", "clean")), [r.lang for r in seen])
    return model


def _outputs(source: DataFrame, model: TextCnn) -> DataFrame:
    """The model's output for every text, before calibration, within the range that probabilities tell apart."""
    shared = source.sparkSession.sparkContext.broadcast(_pressed(model))

    def start():
        own = pickle.loads(zlib.decompress(shared.value))
        return lambda data: (float(np.clip(own.logit(word_buckets(data, own.settings)), -60, 60)),)

    return with_outputs(source, [F.col("text")], start, [T.StructField("logit", T.DoubleType())], ["__id", "lang"])


def score_toxicity(
    docs: DataFrame,
    model: TextCnn,
    text_col: str = "text",
    lang_col: str = "lang",
    keep: list[str] | None = None,
    outputs: tuple[str, str] = ("toxicity", "is_toxic"),
) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``is_toxic`` (above the threshold of the document's language), or the names in ``outputs``.

    The score depends on the whole text alone.  Null texts score as empty ones, and a null or
    unknown language has the threshold 0.5.  Columns with the names of the outputs are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_pressed(model))

    def start():
        model = pickle.loads(zlib.decompress(shared.value))

        def one(data: bytes, lang: str | None) -> tuple:
            score = model.score(data)
            return score, score >= model.thresholds.get(lang, 0.5)

        return one

    fields = [T.StructField(outputs[0], T.DoubleType()), T.StructField(outputs[1], T.BooleanType())]
    return with_outputs(docs, [utf8(text_col), F.col(lang_col).cast("string")], start, fields, keep)
