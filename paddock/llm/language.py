"""Language identification: averaged embeddings of hashed three-letter pieces, and a linear softmax.

The model is small and is trained with NumPy on a bounded sample of labelled documents. For
prediction, each piece's embedding is multiplied out to one score per language beforehand, so a
text of any length costs one table lookup per character.

Those probabilities only weigh the taught languages against each other. Whether a text is in the chosen
language at all is judged by how usual its pieces are there, with a limit set between that language's own
texts and texts that must be rejected: those of the other languages, and its own with shuffled letters.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.segments import LETTER, character_classes, code_points, slices
from paddock.llm.texts import filter_texts, map_texts, split_by_id
from paddock.session import shared_root

BUCKET_BITS = 15
DIMENSIONS = 12
#: Labelled documents of each language used for training: the sample's stated bound.
DOCUMENTS_PER_LANGUAGE = 600
#: Characters in one training example; each document gives up to ``EXAMPLES`` of them, spread over the text.
EXAMPLE_CHARS = 300
EXAMPLES = 6
UNKNOWN = "und"
#: Pieces of average usualness that are added to each text, so that a few odd words do not reject a short one.
EXTRA_PIECES = 30


def letter_pieces(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all three-character windows with a letter, and the text of each.

    Letters count in lower case; a run of anything else counts as one space each, as do text borders.
    """
    joined, points, starts = code_points([f" {t.lower()} " for t in texts])
    del joined
    points = np.where(character_classes()[points] == LETTER, points, 32).astype(np.uint32)
    code = points[:-2] * np.uint32(0x9E3779B1) + points[1:-1] * np.uint32(0x85EBCA77) + points[2:] * np.uint32(0xC2B2AE3D)
    code ^= code >> np.uint32(15)
    code *= np.uint32(0x2C1B3C6D)
    letter = points != 32
    used = letter[:-2] | letter[1:-1] | letter[2:]
    used[starts[1:-1] - 1] = used[starts[1:-1] - 2] = False  # windows over two texts
    at = np.flatnonzero(used)
    return (code[at] >> np.uint32(32 - BUCKET_BITS)).astype(np.int64), np.searchsorted(starts, at, "right") - 1


@dataclass
class LanguageModel:
    """Scores per piece and language, the languages, and how usual each piece is in each language.

    A text is accepted if its pieces are usual enough in its most probable language, see ``set_limits``.
    """

    scores: np.ndarray
    languages: list[str]
    usual: np.ndarray | None = None
    limits: np.ndarray | None = None

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, calibrated probability and acceptance of each text; ``und``, 0 and false without letters."""
        names, best, accepted = [], np.zeros(len(texts)), np.zeros(len(texts), bool)
        for first, group in slices(texts):
            bucket, text = letter_pieces(group)
            count = np.bincount(text, minlength=len(group))
            sums = np.stack([np.bincount(text, s[bucket], minlength=len(group)) for s in self.scores.T], 1)
            chance = softmax(sums / np.maximum(count, 1)[:, None])
            names += [self.languages[i] if n else UNKNOWN for i, n in zip(chance.argmax(1).tolist(), count.tolist(), strict=True)]
            best[first : first + len(group)] = np.where(count > 0, chance.max(1), 0)
            if self.usual is not None:
                own = chance.argmax(1)
                total = np.bincount(text, self.usual[bucket, own[text]], minlength=len(group))
                accepted[first : first + len(group)] = (count > 0) & (total / (count + EXTRA_PIECES) >= self.limits[own])
        return names, best, accepted


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def train(texts: list[str], labels: list[str], epochs: int = 4, rate: float = 0.5, seed: int = 1) -> LanguageModel:
    """Fit by stochastic gradient descent; a tenth of the texts calibrates scores, whole texts set the limits of rejection.

    Without any labelled text the model knows no language and answers ``und``.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel(np.zeros((1 << BUCKET_BITS, 1)), [UNKNOWN])
    rng = np.random.default_rng(seed)
    examples = [(t[a : a + EXAMPLE_CHARS], languages.index(y), i % 10 == 9) for i, (t, y) in enumerate(zip(texts, labels, strict=True))
                for a in np.unique(np.linspace(0, max(0, len(t) - EXAMPLE_CHARS), EXAMPLES).astype(int))]
    parts = [letter_pieces([x])[0] for x, _, _ in examples]
    usable = [i for i, p in enumerate(parts) if len(p)]
    held = [i for i in usable if examples[i][2]]
    taught = [i for i in usable if not examples[i][2]] or usable
    weights = np.bincount([examples[i][1] for i in taught], minlength=len(languages))
    weights = weights.sum() / np.maximum(weights, 1) / len(languages)
    embed = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS))
    out = np.zeros((DIMENSIONS, len(languages)))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(taught).tolist():
            piece, y = parts[i], examples[i][1]
            mean = embed[piece].mean(0)
            error = softmax((mean @ out)[None])[0]
            error[y] -= 1
            error *= step * weights[y]
            pull = out @ error
            out -= np.outer(mean, error)
            np.subtract.at(embed, piece, pull * (20 / len(piece)))
    model = LanguageModel(embed @ out, languages)
    calibrate(model, [parts[i] for i in held or taught], [examples[i][1] for i in held or taught])
    set_limits(model, texts, labels, rng)
    return model


def calibrate(model: LanguageModel, parts: list[np.ndarray], truth: list[int]) -> None:
    """Scale the scores so that probabilities match hit rates."""
    raw, y = np.stack([model.scores[p].mean(0) for p in parts]), np.array(truth)
    loss = {t: -np.log(softmax(raw * t)[np.arange(len(y)), y] + 1e-12).mean() for t in np.geomspace(0.1, 10, 41)}
    scale = min(loss, key=loss.get)
    model.scores = model.scores * scale


def _shuffled(text: str, rng: np.random.Generator) -> str:
    """The text with its letters in random order; all else stays in place."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.int32).copy()
    at = np.flatnonzero(character_classes()[points] == LETTER)
    points[at] = points[rng.permutation(at)]
    return points.tobytes().decode("utf-32-le", "surrogatepass")


def set_limits(model: LanguageModel, texts: list[str], labels: list[str], rng: np.random.Generator) -> None:
    """Measure how usual each piece is in each language, and how usual a text's pieces must be to be accepted.

    Usualness is the log frequency of a piece less its mean over the language's texts. A text is measured
    without its own share in the frequencies, as a new text would be.
    """
    size = 1 << BUCKET_BITS
    parts, y = [letter_pieces([t])[0] for t in texts], np.array([model.languages.index(x) for x in labels])
    model.usual, model.limits = np.zeros((size, len(model.languages)), np.float32), np.zeros(len(model.languages))
    for k in range(len(model.languages)):
        own = [i for i in np.flatnonzero(y == k).tolist() if len(parts[i])]
        if not own:
            continue
        counts = np.bincount(np.concatenate([parts[i] for i in own]), minlength=size) + 0.1
        usual, total = np.log(counts / counts.sum()), counts.sum()
        sums = []
        for i in own:
            piece, place, times = np.unique(parts[i], return_inverse=True, return_counts=True)
            less = np.log((counts[piece] - times) / (total - len(parts[i]))) if len(own) > 1 else usual[piece]
            sums.append(less[place].sum())
        lengths = np.array([len(parts[i]) for i in own])
        mean = np.median(np.array(sums) / lengths)
        model.usual[:, k] = usual - mean
        inside = (np.array(sums) - mean * lengths) / (lengths + EXTRA_PIECES)
        others = [parts[i] for i in np.flatnonzero(y != k).tolist()] + [letter_pieces([_shuffled(texts[i], rng)])[0] for i in own]
        outside = np.array([model.usual[p, k].sum() / (len(p) + EXTRA_PIECES) for p in others if len(p) > EXTRA_PIECES])
        model.limits[k] = _limit(inside, outside)


def _limit(inside: np.ndarray, outside: np.ndarray) -> float:
    """The limit that errs least on both sides, each counted by its share; within a gap, nearer to the inside."""
    inside, outside = np.sort(inside), np.sort(outside)
    if not len(outside):
        return float(inside[0])
    lost = np.arange(len(inside)) / len(inside)
    passed = 1 - np.searchsorted(outside, inside) / len(outside)
    best = int(np.argmin(lost + passed))
    below = max(inside[best - 1] if best else -np.inf, outside[max(np.searchsorted(outside, inside[best]) - 1, 0)])
    return float(inside[best] - max(inside[best] - below, 0) / 4)


def fit(docs: DataFrame, usable: Column) -> LanguageModel:
    """Train on the ``DOCUMENTS_PER_LANGUAGE`` usable documents of each language with the smallest hashed ids.

    Rows with a null text, language or id are not used; rows that repeat an id and language count once.
    Only the passages that training looks at leave the workers, however long the texts are.
    """
    shared_root(docs.sparkSession)
    labelled = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct("doc_id").alias("ids")).collect()
    if not sizes:
        return train([], [])
    # About twice as many ids as needed have a hash in this share of all hashes: only they are ranked.
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], 2.0 * DOCUMENTS_PER_LANGUAGE / r["ids"])])
    by_hash = Window.partitionBy("lang").orderBy("chance", "doc_id")
    chosen = (labelled.where(F.xxhash64("doc_id") / 2.0**64 + 0.5 < F.element_at(share, F.col("lang")))
              .select("lang", "doc_id", F.xxhash64("doc_id").alias("chance")).distinct().withColumn("place", F.row_number().over(by_hash))
              .where(F.col("place") <= DOCUMENTS_PER_LANGUAGE).select("doc_id").distinct().checkpoint())
    near, _ = split_by_id(labelled.select("doc_id", "lang", "text"), chosen)
    rows = (near.join(chosen, "doc_id", "left_semi").groupBy("lang", "doc_id").agg(F.min(example_passages()).alias("text"))
            .orderBy("lang", F.xxhash64("doc_id"), "doc_id").collect())
    return train([r["text"] for r in rows], [r["lang"] for r in rows])


def example_passages() -> Column:
    """The passages of a text that give training examples, joined; a text no longer than they are stays whole."""
    cuts = [f"substring(text, CAST((char_length(text) - {EXAMPLE_CHARS}) * {k}L div {EXAMPLES - 1} AS INT) + 1, {EXAMPLE_CHARS})"
            for k in range(EXAMPLES)]
    return F.expr(f"CASE WHEN char_length(text) <= {EXAMPLE_CHARS * EXAMPLES} THEN text ELSE concat({', '.join(cuts)}) END")


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``accepted`` for every whole text.

    Null texts and texts without letters are ``und`` with score 0 and not accepted. Repeated rows are
    each judged; an empty table gives no rows.
    """
    packed = pickle.dumps(model)

    def make(rows: dict) -> dict:
        known = pickle.loads(packed)
        names, score, accepted = known.predict(rows["text"])
        return {"doc_id": rows["doc_id"], "lang_pred": names, "score": score, "accepted": accepted}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, make, f"doc_id {kind}, lang_pred string, score double, accepted boolean", "doc_id")


def recognised(docs: DataFrame) -> DataFrame:
    """The documents whose language a model trained on their own labelled rows accepts, with all their columns."""
    packed = pickle.dumps(fit(docs, F.lit(True)))

    def keep(texts: list[str]) -> np.ndarray:
        known = pickle.loads(packed)
        return known.predict(texts)[2]

    return filter_texts(docs, keep)


def held_out() -> Column:
    """The quarter of the documents that is kept from training, by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def identified_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of all documents, with ``held_out`` for those that the model never saw."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = identify(docs, fit(docs, ~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
